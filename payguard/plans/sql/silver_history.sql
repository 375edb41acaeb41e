SELECT transaction_id, valid_from, valid_to, file_path AS source_file, ingestion_date, amount, isFraud,
       CAST(5 * isFraud + 4 * isFlaggedFraud
            + 2 * (CASE WHEN amount > 200000 THEN 1 ELSE 0 END)
            + 2 * (CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END)
            + (CASE WHEN upper(type) IN ('TRANSFER', 'CASH_OUT') THEN 2 ELSE 0 END) AS INTEGER) AS risk_score
FROM versions
