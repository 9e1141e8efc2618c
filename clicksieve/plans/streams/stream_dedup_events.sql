-- uses: complete_events
SELECT ip, event_time, category_id, event_type, min(arrival_time) AS arrival_time
FROM complete_events
GROUP BY ALL
