SELECT transaction_id, count(*) AS lines, count(DISTINCT file_path) AS files,
       min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       count(DISTINCT (step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud)) = 1 AS same_content
FROM keyed GROUP BY transaction_id HAVING count(*) >= 2
