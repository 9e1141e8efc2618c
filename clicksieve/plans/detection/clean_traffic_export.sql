-- uses: marked_events
SELECT ip, event_time, category_id, event_type, min(arrival_time) AS first_arrival, event_date
FROM marked_events
WHERE NOT is_bot
GROUP BY ALL
