SELECT transaction_id, transaction_type,
       oldbalanceOrg - amount - newbalanceOrig AS orig_error,
       oldbalanceDest + amount - newbalanceDest AS dest_error
FROM silver WHERE amount IS NOT NULL
