SELECT file_name, line_text FROM log_lines WHERE regexp_full_match(file_name, 'data[0-9]+\.json')
