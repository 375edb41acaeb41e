SELECT ingestion_date, total_transactions, total_frauds,
       CAST(round(CAST(CAST(fraud_ratio_percent AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS fraud_percentage,
       fraud_amount
FROM gold ORDER BY ingestion_date
