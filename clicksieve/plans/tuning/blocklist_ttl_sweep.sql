-- uses: complete_events, judged_windows
WITH RECURSIVE detections AS (
    SELECT ip, ends FROM judged_windows WHERE is_bot
), made(ttl_minutes, ip, listed) AS (
    SELECT ttl_minutes, ip, min(ends)
    FROM detections, unnest([5, 10, 30, 60, 1440]) t(ttl_minutes)
    GROUP BY ALL
    UNION ALL
    SELECT ttl_minutes, d.ip, min(ends)
    FROM made m JOIN detections d ON d.ip = m.ip AND ends >= listed + ttl_minutes * 60
    GROUP BY ALL
), coverage AS (
    SELECT ttl_minutes, count(e.ip) AS amount, count(*) FILTER (event_type = 'click') AS clicks
    FROM made m
    LEFT JOIN complete_events e
        ON e.ip = m.ip AND sent >= listed AND sent < listed + ttl_minutes * 60
    GROUP BY ttl_minutes, m.ip, listed
)
SELECT
    ttl_minutes,
    count(amount) AS entries,
    coalesce(sum(amount), 0)::BIGINT AS covered_events,
    coalesce(sum(clicks), 0)::BIGINT AS covered_clicks,
    count(*) FILTER (amount = 0) AS idle_entries
FROM unnest([5, 10, 30, 60, 1440]) t(ttl_minutes) LEFT JOIN coverage USING (ttl_minutes)
GROUP BY ttl_minutes
