-- uses: complete_events
SELECT printf(
    '{"unix_time": %d, "category_id": %d, "ip": %s, "type": %s}',
    sent, category_id, to_json(ip)::VARCHAR, to_json(event_type)::VARCHAR
) AS line
FROM complete_events
