WITH documents AS MATERIALIZED (
    SELECT try(decode(msg_value)) AS text FROM topic_messages WHERE json_valid(text)
), quoted AS (
    SELECT DISTINCT json_extract_string(text, '$') AS line
    FROM documents
    WHERE json_type(text) = 'VARCHAR'
)
SELECT
    file_name,
    count(*) FILTER (contains(line_text, '}')) AS records,
    count(line) FILTER (contains(line_text, '}')) AS published,
    min(line_no) FILTER (contains(line_text, '}') AND line IS NULL) AS first_unpublished_line,
    CASE published WHEN 0 THEN 'none' WHEN records THEN 'all' ELSE 'some' END AS status
FROM log_lines LEFT JOIN quoted ON line = line_text
GROUP BY file_name
