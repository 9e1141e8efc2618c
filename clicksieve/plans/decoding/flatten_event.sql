-- uses: parsed_lines
SELECT file_name, line_no, ip, event_time, category_id, event_type
FROM parsed_lines
WHERE reason IS NULL
