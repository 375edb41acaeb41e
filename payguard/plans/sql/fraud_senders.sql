SELECT sender_id, count(*) AS frauds, sum(amount) AS fraud_amount,
       min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM silver WHERE isFraud = 1 GROUP BY sender_id HAVING count(*) >= 2
