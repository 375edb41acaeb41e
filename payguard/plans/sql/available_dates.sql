SELECT DISTINCT strftime(ingestion_date, '%Y-%m-%d') AS ingestion_date FROM gold ORDER BY 1 DESC
