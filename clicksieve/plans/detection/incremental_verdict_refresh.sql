-- uses: window_members, judged_windows
WITH loaded AS (
    SELECT
        *,
        (arrival_time AT TIME ZONE 'UTC')::DATE AS load_date,
        min(load_date) OVER own AS first_load,
        max(load_date) OVER own AS last_load
    FROM window_members
    WINDOW own AS (PARTITION BY ip, window_end)
), first_loads AS (
    SELECT
        ip, window_end, first_load, last_load,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) > 10 OR count(DISTINCT category_id) > 5
            OR (views > 0 AND clicks > 3 * views) AS first_is_bot
    FROM loaded
    WHERE load_date = first_load
    GROUP BY ip, window_end, first_load, last_load
)
SELECT ip, window_end, amount, is_bot, first_load, last_load, first_is_bot
FROM judged_windows JOIN first_loads USING (ip, window_end)
