-- standalone
SELECT file_path, file_name, modification_time AS mod_time
FROM landing_files
WHERE contains(file_path, 'paysim') AND ends_with(file_path, '.csv')
