SELECT file_path, line_no, transaction_id FROM valid
