SELECT g.ingestion_date, p.ingestion_date AS prev_date,
       g.total_transactions - p.total_transactions AS txn_change,
       g.fraud_amount - p.fraud_amount AS fraud_amount_change
FROM gold g LEFT JOIN gold p
  ON p.ingestion_date = (SELECT max(ingestion_date) FROM gold x WHERE x.ingestion_date < g.ingestion_date)
