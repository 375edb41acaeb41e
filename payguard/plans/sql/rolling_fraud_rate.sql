SELECT g.ingestion_date, count(*) AS days_in_window,
       CAST(sum(w.total_transactions) AS BIGINT) AS window_transactions,
       CAST(sum(w.total_frauds) AS BIGINT) AS window_frauds,
       CAST(sum(w.total_frauds) AS DOUBLE) / sum(w.total_transactions) AS window_fraud_rate
FROM gold g JOIN gold w ON w.ingestion_date BETWEEN g.ingestion_date - 6 AND g.ingestion_date
GROUP BY g.ingestion_date
