SELECT transaction_id, file_path AS source_file, ingestion_date, line_no FROM survivors
