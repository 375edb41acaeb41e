-- standalone
SELECT t.file_path, t.status,
       CASE WHEN t.status = 'STARTED' THEN 'stuck'
            WHEN l.file_path IS NULL THEN 'missing'
            ELSE 'changed' END AS drift,
       t.modification_time AS tracked_time, l.modification_time AS listed_time
FROM file_tracker t LEFT JOIN landing_files l USING (file_path)
WHERE t.status = 'STARTED'
   OR (t.status = 'SUCCESS' AND (l.file_path IS NULL OR l.modification_time <> t.modification_time))
