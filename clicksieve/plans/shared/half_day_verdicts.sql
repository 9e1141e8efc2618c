-- Each window's verdict after every half-day batch that touched it.
-- uses: half_day_members
SELECT
    t.ip, t.window_end, t.batch_no,
    count(*) AS amount,
    count(*) FILTER (m.batch_no < t.batch_no) AS relabelled,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    amount > 10 OR count(DISTINCT category_id) > 5 OR (views > 0 AND clicks > 3 * views) AS is_bot
FROM (SELECT DISTINCT ip, window_end, batch_no FROM half_day_members) t
JOIN half_day_members m ON m.ip = t.ip AND m.window_end = t.window_end AND m.batch_no <= t.batch_no
GROUP BY t.ip, t.window_end, t.batch_no
