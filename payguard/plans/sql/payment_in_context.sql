SELECT s.transaction_id, count(p.transaction_id) AS past_txns, max(p.amount) AS past_max_amount,
       count(p.transaction_id) FILTER (WHERE p.step >= s.step - 24) AS day_txns,
       coalesce(sum(p.amount) FILTER (WHERE p.step >= s.step - 24), 0) AS day_amount,
       s.step - max(p.step) AS steps_since_last,
       coalesce(bool_and(p.receiver_id <> s.receiver_id), true) AS new_receiver
FROM silver s LEFT JOIN silver p ON p.sender_id = s.sender_id AND p.step < s.step
GROUP BY s.transaction_id, s.step
