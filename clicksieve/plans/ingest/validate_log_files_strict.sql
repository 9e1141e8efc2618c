-- uses: parsed_lines
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (strict_reason = 'no_object') AS skipped,
    count(*) FILTER (strict_reason IS NULL) AS valid,
    count(*) FILTER (strict_reason <> 'no_object') AS invalid,
    min(line_no) FILTER (strict_reason <> 'no_object') AS first_invalid_line,
    invalid = 0 AS accepted
FROM parsed_lines
GROUP BY file_name
