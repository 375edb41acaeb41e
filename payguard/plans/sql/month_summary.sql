SELECT strftime(ingestion_date, '%Y_%m') AS year_month, count(*) AS transactions,
       CAST(sum(isFraud) AS BIGINT) AS frauds, sum(amount) AS amount,
       sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS fraud_amount,
       count(DISTINCT sender_id) AS unique_senders, count(DISTINCT receiver_id) AS unique_receivers
FROM silver GROUP BY 1
