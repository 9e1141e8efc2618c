-- uses: complete_events
SELECT
    'ad-events' AS topic,
    to_json(printf(
        '{"unix_time": %d, "category_id": %d, "ip": %s, "type": %s}',
        sent, category_id, to_json(ip)::VARCHAR, to_json(event_type)::VARCHAR
    ))::VARCHAR AS msg_value
FROM complete_events
