SELECT file_path, ingestion_date, count(*) AS lines,
       count(*) FILTER (WHERE (file_path, line_no) IN (SELECT (file_path, line_no) FROM violations)) AS invalid_lines,
       CAST(count(*) FILTER (WHERE (file_path, line_no) IN (SELECT (file_path, line_no) FROM violations)) AS DOUBLE) / count(*) AS failure_rate,
       count(DISTINCT transaction_id) AS distinct_keys
FROM keyed GROUP BY file_path, ingestion_date
