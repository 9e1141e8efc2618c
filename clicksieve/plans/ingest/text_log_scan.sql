SELECT file_name, line_text FROM log_lines
