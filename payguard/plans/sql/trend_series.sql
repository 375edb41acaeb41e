SELECT ingestion_date, total_transactions, total_frauds, avg_risk_score, fraud_amount, high_value_txns
FROM gold ORDER BY ingestion_date
