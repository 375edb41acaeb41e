SELECT ingestion_date,
       count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS tp,
       count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud <> 1) AS fp,
       count(*) FILTER (WHERE isFlaggedFraud <> 1 AND isFraud = 1) AS fn,
       count(*) FILTER (WHERE isFlaggedFraud <> 1 AND isFraud <> 1) AS tn,
       CAST(count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE isFlaggedFraud = 1), 0) AS precision,
       CAST(count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE isFraud = 1), 0) AS recall
FROM silver WHERE isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL
GROUP BY ingestion_date
