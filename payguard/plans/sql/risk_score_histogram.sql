SELECT ingestion_date, risk_score, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY ingestion_date) AS share
FROM silver GROUP BY ingestion_date, risk_score
