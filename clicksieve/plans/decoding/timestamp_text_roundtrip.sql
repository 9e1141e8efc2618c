-- uses: complete_events
SELECT
    ip,
    event_time,
    strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS stored_text,
    event_time AS read_back
FROM complete_events
