-- uses: complete_events, marked_events
SELECT
    t.ip, t.event_time,
    count(*) AS amount,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    count(DISTINCT category_id)::INTEGER AS categories
FROM (SELECT DISTINCT ip, event_time, sent FROM marked_events WHERE NOT is_bot) t
JOIN complete_events e ON e.ip = t.ip AND e.sent > t.sent - 600 AND e.sent <= t.sent
GROUP BY t.ip, t.event_time
HAVING amount > 10 OR categories > 5 OR (views > 0 AND clicks > 3 * views)
