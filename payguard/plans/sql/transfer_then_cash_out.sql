SELECT t.transaction_id AS transfer_id, c.transaction_id AS cash_out_id, t.receiver_id AS account_id,
       c.step - t.step AS step_gap, t.amount, t.isFraud AS transfer_fraud, c.isFraud AS cash_out_fraud
FROM silver t JOIN silver c
  ON c.sender_id = t.receiver_id AND c.amount = t.amount
 AND c.step - t.step > 0 AND c.step - t.step <= 24
WHERE t.transaction_type = 'TRANSFER' AND c.transaction_type = 'CASH_OUT'
