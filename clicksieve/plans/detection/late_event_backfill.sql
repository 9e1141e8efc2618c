-- uses: window_members, judged_windows, timely_members
WITH streamed AS (
    SELECT
        ip, ends,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) > 10 OR count(DISTINCT category_id) > 5
            OR (views > 0 AND clicks > 3 * views) AS is_bot
    FROM timely_members
    GROUP BY ip, ends
), counted AS (
    SELECT
        ip, event_time, category_id, event_type,
        count(*) FILTER (ends <= sent + 300) AS timely_copies,
        bool_or(is_bot) AS was_bot
    FROM timely_members JOIN streamed USING (ip, ends)
    GROUP BY ALL
), repaired AS (
    SELECT
        ip, event_time, category_id, event_type,
        count(*) // 2 AS copies,
        bool_or(is_bot) AS is_bot
    FROM window_members JOIN judged_windows USING (ip, ends)
    GROUP BY ALL
)
SELECT
    ip, event_time, category_id, event_type,
    copies - coalesce(timely_copies, 0) AS late_copies, was_bot, is_bot
FROM repaired LEFT JOIN counted USING (ip, event_time, category_id, event_type)
