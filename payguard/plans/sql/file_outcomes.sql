-- standalone
WITH pending AS (
    SELECT file_path, file_name,
           CASE WHEN regexp_full_match(file_name, 'paysim_transactions_[0-9]{8}\.csv')
                THEN CAST(try_strptime(substr(file_name, 21, 8), '%Y%m%d') AS DATE) END AS ingestion_date
    FROM landing_files
    WHERE contains(file_path, 'paysim') AND ends_with(file_path, '.csv')
      AND file_path NOT IN (SELECT file_path FROM file_tracker WHERE status = 'SUCCESS')
), counts AS (
    SELECT file_path, count(*) AS n FROM payment_lines GROUP BY file_path
)
SELECT p.file_path, p.ingestion_date, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count,
       CASE WHEN p.ingestion_date IS NOT NULL AND coalesce(c.n, 0) > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN p.ingestion_date IS NULL THEN 'Cannot derive a date from the file name'
            WHEN coalesce(c.n, 0) = 0 THEN 'Empty file' END AS error_message
FROM pending p LEFT JOIN counts c USING (file_path)
