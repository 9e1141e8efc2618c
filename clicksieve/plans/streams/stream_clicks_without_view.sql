-- uses: complete_events
SELECT
    c.ip, c.category_id, c.event_time AS click_time,
    if(c.sent - v.sent <= 600, v.event_time, NULL) AS view_time,
    view_time IS NULL AS unsupported
FROM (FROM complete_events WHERE event_type = 'click') c
ASOF LEFT JOIN (FROM complete_events WHERE event_type = 'view') v
    ON c.ip = v.ip AND c.category_id = v.category_id AND c.sent >= v.sent
