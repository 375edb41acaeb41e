SELECT receiver_id, count(DISTINCT sender_id) AS senders, count(*) AS txns, sum(amount) AS amount,
       CAST(sum(isFraud) AS BIGINT) AS frauds
FROM silver GROUP BY receiver_id
ORDER BY senders DESC, txns DESC, receiver_id LIMIT 100
