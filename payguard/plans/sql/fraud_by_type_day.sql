SELECT ingestion_date, transaction_type, false AS is_total, count(*) AS transactions,
       CAST(sum(isFraud) AS BIGINT) AS frauds, sum(amount) AS amount,
       sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS fraud_amount
FROM silver GROUP BY ingestion_date, transaction_type
UNION ALL
SELECT ingestion_date, NULL, true, count(*), CAST(sum(isFraud) AS BIGINT), sum(amount),
       sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END)
FROM silver GROUP BY ingestion_date
