-- After an entry, only events from its expiry on can count towards the next one.
-- uses: complete_events, window_members, judged_windows
WITH RECURSIVE made(ip, listed) AS (
    SELECT ip, min(ends) FROM judged_windows WHERE is_bot GROUP BY ip
    UNION ALL
    SELECT ip, min(ends)
    FROM (
        SELECT
            w.ip, ends,
            count(*) FILTER (event_type = 'click') AS clicks,
            count(*) FILTER (event_type = 'view') AS views
        FROM made m JOIN window_members w ON w.ip = m.ip AND sent >= listed + 600
        GROUP BY w.ip, ends
        HAVING count(*) > 10 OR count(DISTINCT category_id) > 5
            OR (views > 0 AND clicks > 3 * views)
    )
    GROUP BY ip
), traffic AS (
    SELECT
        e.ip,
        count(*) FILTER (sent < listed + 600) AS blocked_events,
        count(*) - blocked_events AS allowed_events
    FROM complete_events e ASOF LEFT JOIN made m ON e.ip = m.ip AND sent >= listed
    GROUP BY e.ip
)
SELECT
    ip,
    count(*) AS entries,
    to_timestamp(min(listed)) AS first_listed_at,
    to_timestamp(max(listed)) AS last_listed_at,
    blocked_events,
    allowed_events
FROM made JOIN traffic USING (ip)
GROUP BY ALL
