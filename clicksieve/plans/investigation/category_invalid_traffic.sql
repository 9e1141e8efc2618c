-- uses: marked_events
SELECT
    event_date, category_id,
    count(*) AS amount,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (is_bot) AS bot_amount,
    count(*) FILTER (is_bot AND event_type = 'click') AS bot_clicks,
    count(*) FILTER (is_bot AND event_type = 'view') AS bot_views,
    count(DISTINCT ip) FILTER (is_bot) AS bot_ips,
    (clicks - bot_clicks) / nullif(views - bot_views, 0) AS clean_rate
FROM marked_events
GROUP BY event_date, category_id
