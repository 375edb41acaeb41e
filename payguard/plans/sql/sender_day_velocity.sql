SELECT sender_id, ingestion_date, count(*) AS txns, sum(amount) AS amount,
       count(DISTINCT receiver_id) AS receivers, max(amount) AS max_amount
FROM silver GROUP BY sender_id, ingestion_date
