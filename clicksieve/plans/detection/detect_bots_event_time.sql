-- uses: labelled_records
SELECT
    ip AS ip_address,
    category_id::VARCHAR AS category_id,
    strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS unix_time,
    event_type,
    bool_or(is_bot)::VARCHAR AS is_bot
FROM labelled_records
WHERE input = 'topic'
GROUP BY ALL
