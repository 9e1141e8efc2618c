-- Every message and every log line, with what the lenient and the strict parser make of it.
-- Objects are followed three levels deep, and repeated keys are not modelled.
WITH texts AS (
    SELECT msg_partition, msg_offset, msg_value, arrival_time, decode(msg_value, 'replace') AS text
    FROM topic_messages
    UNION ALL BY NAME
    SELECT file_name, line_no, line_text, line_text AS text FROM log_lines
), spans AS (
    SELECT
        *,
        nullif(regexp_extract(replace(text, '\', ''), '(?s)\{.*\}'), '') AS span,
        regexp_extract(
            span, '^\{(?:"[^"]*"|[^"{}]|\{(?:"[^"]*"|[^"{}]|\{(?:"[^"]*"|[^"{}])*\})*\})*\}'
        ) AS head
    FROM texts
), objects AS MATERIALIZED (
    SELECT *, if(json_valid(head), head, NULL) AS doc FROM spans
), fields AS (
    SELECT
        *,
        nullif(json_type(doc, '$.unix_time'), 'NULL') AS time_kind,
        nullif(json_type(doc, '$.category_id'), 'NULL') AS category_kind,
        nullif(json_type(doc, '$.ip'), 'NULL') AS ip_kind,
        nullif(json_type(doc, '$.type'), 'NULL') AS type_kind,
        json_extract_string(doc, '$.unix_time') AS time_text,
        try_cast(json_extract_string(doc, '$.category_id') AS INTEGER) AS category_id,
        json_extract_string(doc, '$.ip') AS ip,
        json_extract_string(doc, '$.type') AS event_type
    FROM objects
), checked AS (
    SELECT
        *,
        try_cast(CASE
            WHEN time_kind <> 'VARCHAR' THEN trunc(try_cast(time_text AS DOUBLE))
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN floor(epoch(try_cast(time_text AS TIMESTAMPTZ)))
        END AS BIGINT) AS sent,
        doc IS NULL
            OR (time_kind IS NOT NULL AND (sent BETWEEN 0 AND 253402300799) IS NOT TRUE)
            OR category_kind NOT IN ('BIGINT', 'UBIGINT')
            OR (category_kind IS NOT NULL AND category_id IS NULL)
            OR ip_kind <> 'VARCHAR' OR type_kind <> 'VARCHAR' AS wrong,
        (time_kind || category_kind || ip_kind || type_kind) IS NULL AS incomplete
    FROM fields
)
SELECT
    msg_partition, msg_offset, msg_value, arrival_time, file_name, line_no, line_text, span,
    ip, category_id, event_type, sent,
    to_timestamp(if(sent BETWEEN 0 AND 253402300799, sent, NULL)) AS event_time,
    floor(epoch(arrival_time))::BIGINT AS arrived,
    CASE
        WHEN span IS NULL THEN 'no_object'
        WHEN wrong OR time_kind = 'DOUBLE' THEN 'malformed'
        WHEN incomplete THEN 'missing_field'
    END AS reason,
    CASE
        WHEN span IS NULL THEN 'no_object'
        WHEN wrong OR time_kind = 'VARCHAR' OR head <> span THEN 'malformed'
        WHEN incomplete THEN 'missing_field'
    END AS strict_reason
FROM checked
