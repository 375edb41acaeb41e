SELECT file_path, line_no, validation_reason FROM violations
