WITH logs AS (
    SELECT
        file_name,
        count(*) AS lines,
        CASE
            WHEN NOT regexp_full_match(file_name, 'data[0-9]+\.json') THEN 'spool'
            WHEN max(strlen(line_text)) > 1024 THEN 'errors'
            ELSE 'deleted'
        END AS location
    FROM log_lines
    GROUP BY file_name
)
SELECT
    file_name, location,
    if(location = 'deleted', lines, 0) AS published,
    if(location = 'deleted', 0, lines) AS kept_lines
FROM logs
