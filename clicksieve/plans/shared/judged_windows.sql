-- The measures and the verdict of each address and window.
-- uses: window_members
SELECT
    ip, window_end, ends,
    count(*) AS amount,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    count(DISTINCT category_id)::INTEGER AS categories,
    min(event_time) AS first_event_time,
    clicks / nullif(views, 0) AS rate,
    amount > 10 OR categories > 5 OR (views > 0 AND clicks > 3 * views) AS is_bot
FROM window_members
GROUP BY ip, window_end, ends
