SELECT CAST(coalesce(sum(total_transactions), 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(sum(total_frauds), 0) AS BIGINT) AS total_frauds,
       coalesce(sum(fraud_amount), 0.0) AS fraud_amount,
       coalesce(sum(total_transaction_value), 0.0) AS total_transaction_value,
       avg(fraud_ratio_percent) AS avg_fraud_percent
FROM gold
