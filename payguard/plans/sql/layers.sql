-- Reference statement of the layers over the stored landing tables, written
-- independently of the DataFrame code (rules as a UNION ALL, dedupe as a
-- window). Each query file appends its final SELECT to this WITH chain.
WITH accepted_files AS (
    SELECT file_path, file_name,
           CAST(try_strptime(substr(file_name, 21, 8), '%Y%m%d') AS DATE) AS ingestion_date
    FROM landing_files
    WHERE contains(file_path, 'paysim') AND ends_with(file_path, '.csv')
      AND regexp_full_match(file_name, 'paysim_transactions_[0-9]{8}\.csv')
),
lines AS (
    SELECT l.*, f.ingestion_date
    FROM payment_lines l JOIN accepted_files f USING (file_path)
    WHERE f.ingestion_date IS NOT NULL
),
amount_text AS (
    -- Java's Double.toString: plain in [1e-3, 1e7), else d.dddEn.
    SELECT *,
           CASE WHEN amount IS NULL THEN NULL
                WHEN isnan(amount) THEN 'NaN'
                WHEN amount <> 0 AND abs(amount) >= 1e7 THEN
                     (CASE WHEN amount < 0 THEN '-' ELSE '' END)
                     || left(rtrim(split_part(CAST(abs(amount) AS VARCHAR), '.', 1) || split_part(CAST(abs(amount) AS VARCHAR), '.', 2), '0'), 1)
                     || '.'
                     || coalesce(nullif(substr(rtrim(split_part(CAST(abs(amount) AS VARCHAR), '.', 1) || split_part(CAST(abs(amount) AS VARCHAR), '.', 2), '0'), 2), ''), '0')
                     || 'E' || CAST(length(split_part(CAST(abs(amount) AS VARCHAR), '.', 1)) - 1 AS VARCHAR)
                ELSE CAST(amount AS VARCHAR) END AS amount_txt
    FROM lines
),
keyed AS (
    SELECT * EXCLUDE (amount_txt),
           sha256(concat_ws('||', CAST(step AS VARCHAR), type, amount_txt, nameOrig, nameDest)) AS transaction_id
    FROM amount_text
),
violations AS (
    SELECT file_path, line_no, 'INVALID_AMOUNT' AS validation_reason FROM keyed WHERE amount <= 0
    UNION ALL
    SELECT file_path, line_no, 'MISSING_REQUIRED_FIELDS' FROM keyed
    WHERE step IS NULL OR nameOrig IS NULL OR nameDest IS NULL
    UNION ALL
    SELECT file_path, line_no, 'NEGATIVE_OR_INVALID_BALANCE' FROM keyed
    WHERE oldbalanceOrg < 0 OR newbalanceOrig < 0 OR oldbalanceDest < 0 OR newbalanceDest < 0
    UNION ALL
    SELECT file_path, line_no, 'INVALID_TRANSACTION_TYPE' FROM keyed
    WHERE type IS NOT NULL AND type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')
),
invalid_lines AS (
    SELECT k.*, r.validation_reason
    FROM keyed k
    JOIN (SELECT file_path, line_no, string_agg(validation_reason, ',' ORDER BY validation_reason) AS validation_reason
          FROM violations GROUP BY file_path, line_no) r USING (file_path, line_no)
),
quarantine AS (
    SELECT DISTINCT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
           oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, transaction_id,
           file_path AS source_file, ingestion_date, validation_reason
    FROM invalid_lines
),
valid AS (
    SELECT * FROM keyed
    WHERE transaction_id NOT IN (SELECT transaction_id FROM invalid_lines)
),
survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY ingestion_date DESC, file_path DESC, line_no DESC) AS rn
        FROM valid) WHERE rn = 1
),
silver AS (
    SELECT transaction_id, step, upper(type) AS transaction_type, amount, nameOrig AS sender_id,
           oldbalanceOrg, newbalanceOrig, nameDest AS receiver_id, oldbalanceDest, newbalanceDest,
           isFraud, isFlaggedFraud, file_path AS source_file, ingestion_date,
           oldbalanceOrg - newbalanceOrig AS sender_balance_diff,
           newbalanceDest - oldbalanceDest AS receiver_balance_diff,
           CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS is_full_depletion,
           CASE WHEN amount > 200000 THEN 1 ELSE 0 END AS is_high_value,
           CASE WHEN upper(type) IN ('TRANSFER', 'CASH_OUT') THEN 2 ELSE 0 END AS type_risk,
           CAST(5 * isFraud + 4 * isFlaggedFraud
                + 2 * (CASE WHEN amount > 200000 THEN 1 ELSE 0 END)
                + 2 * (CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END)
                + (CASE WHEN upper(type) IN ('TRANSFER', 'CASH_OUT') THEN 2 ELSE 0 END) AS INTEGER) AS risk_score
    FROM survivors
),
gold AS (
    SELECT ingestion_date,
           count(*) AS total_transactions,
           count(DISTINCT sender_id) AS unique_senders,
           count(DISTINCT receiver_id) AS unique_receivers,
           CAST(sum(isFraud) AS BIGINT) AS total_frauds,
           CAST(sum(isFlaggedFraud) AS BIGINT) AS total_flagged_frauds,
           CAST(sum(isFraud) AS DOUBLE) / count(*) AS fraud_rate,
           sum(amount) AS total_transaction_value,
           sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS fraud_amount,
           avg(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS avg_fraud_amount,
           CAST(sum(is_high_value) AS BIGINT) AS high_value_txns,
           CAST(sum(is_full_depletion) AS BIGINT) AS full_depletion_events,
           count(*) FILTER (WHERE transaction_type = 'CASH_OUT') AS cash_out_count,
           count(*) FILTER (WHERE transaction_type = 'TRANSFER') AS transfer_count,
           avg(risk_score) AS avg_risk_score,
           max(risk_score) AS max_risk_score,
           100 * CAST(sum(isFraud) AS DOUBLE) / count(*) AS fraud_ratio_percent,
           strftime(ingestion_date, '%Y_%m') AS year_month
    FROM silver GROUP BY ingestion_date
),
deliveries AS (
    SELECT k.*, CAST(epoch_ms(f.modification_time) AS DATE) AS valid_from
    FROM keyed k JOIN landing_files f USING (file_path)
),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY valid_from) AS valid_to
    FROM (
        SELECT *, row_number() OVER (PARTITION BY valid_from, transaction_id
                                     ORDER BY ingestion_date DESC, file_path DESC, line_no DESC) AS rn
        FROM deliveries
        WHERE (valid_from, transaction_id) NOT IN (
            SELECT (d.valid_from, d.transaction_id) FROM deliveries d JOIN invalid_lines i USING (file_path, line_no)))
    WHERE rn = 1
)
