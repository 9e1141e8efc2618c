SELECT file_name, 'ad-events' AS topic, to_json(line_text)::VARCHAR AS msg_value
FROM log_lines
WHERE regexp_full_match(file_name, 'data[0-9]+\.json')
