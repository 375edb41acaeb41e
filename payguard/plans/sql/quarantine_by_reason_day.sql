SELECT ingestion_date, code AS validation_reason, count(*) AS rows
FROM (SELECT ingestion_date, unnest(string_split(validation_reason, ',')) AS code FROM quarantine)
GROUP BY ALL
