-- uses: complete_events, judged_windows
WITH steps AS (
    SELECT ip, ends, amount, ends - lag(ends) OVER (PARTITION BY ip ORDER BY ends) AS step
    FROM judged_windows
    WHERE is_bot
), episodes AS (
    SELECT
        ip, min(ends) - 600 AS starts, max(ends) AS stops,
        count(*) AS flagged_windows, max(amount) AS peak_amount
    FROM (
        SELECT *, count(*) FILTER (step > 600) OVER (PARTITION BY ip ORDER BY ends) AS episode_no
        FROM steps
    )
    GROUP BY ip, episode_no
)
SELECT
    ip,
    to_timestamp(starts) AS episode_start,
    to_timestamp(stops) AS episode_end,
    flagged_windows,
    count(*) AS amount,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(DISTINCT category_id)::INTEGER AS categories,
    peak_amount
FROM episodes JOIN complete_events USING (ip)
WHERE sent >= starts AND sent < stops
GROUP BY ALL
