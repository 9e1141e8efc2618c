WITH typed AS (
    SELECT
        ip_address AS ip,
        CASE
            WHEN regexp_full_match(unix_time, '[0-9]{1,10}')
                THEN to_timestamp(try_cast(unix_time AS BIGINT))
            WHEN regexp_full_match(unix_time, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d)?')
                THEN try_strptime(
                    unix_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']
                ) AT TIME ZONE 'UTC'
        END AS event_time,
        try_cast(category_id AS INTEGER) AS category,
        event_type,
        is_bot AS verdict
    FROM stored_events
    WHERE regexp_full_match(category_id, '-?[0-9]+')
)
SELECT
    ip, event_time, category AS category_id, event_type,
    count(*) AS source_rows,
    count(*) FILTER (verdict = 'true') > 0 AS is_bot,
    is_bot AND count(*) FILTER (verdict = 'false') > 0 AS conflicting
FROM typed
WHERE event_time IS NOT NULL AND category IS NOT NULL
GROUP BY ip, event_time, category, event_type
