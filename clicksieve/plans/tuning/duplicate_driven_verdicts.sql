-- uses: window_members, judged_windows
WITH once AS (
    SELECT
        ip, window_end,
        count(*) AS amount,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'view') AS views,
        amount > 10 OR count(DISTINCT category_id) > 5
            OR (views > 0 AND clicks > 3 * views) AS is_bot
    FROM (SELECT DISTINCT ip, window_end, event_time, category_id, event_type FROM window_members)
    GROUP BY ip, window_end
)
SELECT
    ip, window_end, w.amount AS raw_amount, once.amount AS distinct_amount, w.is_bot AS raw_is_bot
FROM judged_windows w JOIN once USING (ip, window_end)
WHERE w.is_bot <> once.is_bot
