-- standalone
SELECT file_path, d AS ingestion_date, d IS NOT NULL AS accepted FROM (
    SELECT file_path,
           CASE WHEN regexp_full_match(file_name, 'paysim_transactions_[0-9]{8}\.csv')
                THEN CAST(try_strptime(substr(file_name, 21, 8), '%Y%m%d') AS DATE) END AS d
    FROM landing_files
    WHERE contains(file_path, 'paysim') AND ends_with(file_path, '.csv'))
