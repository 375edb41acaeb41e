SELECT ingestion_date,
       CAST(ingestion_date - CAST(DATE '2024-03-01' + CAST(floor((step - 1) / 24) AS INTEGER) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS lines
FROM keyed WHERE step IS NOT NULL GROUP BY ALL
