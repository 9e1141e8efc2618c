-- uses: complete_events, judged_windows
WITH RECURSIVE flagged AS (
    SELECT ip, ends, 1 AS precedence, 'event_time' AS detector, first_event_time
    FROM judged_windows
    WHERE is_bot
    UNION ALL
    SELECT ip, ends, 2, 'gated', min(event_time)
    FROM (SELECT *, floor(arrived / 10)::BIGINT * 10 + 10 AS ends FROM complete_events)
    WHERE sent BETWEEN ends AND ends + 10
    GROUP BY ip, ends
    HAVING count(*) > 10
    UNION ALL
    SELECT ip, ends, 3, 'arrival', min(event_time)
    FROM (SELECT *, floor(arrived / 5)::BIGINT * 5 + unnest([5, 10]) AS ends FROM complete_events)
    GROUP BY ip, ends
    HAVING count(*) > 10
), offers AS MATERIALIZED (
    SELECT DISTINCT ON (ip, ends) * FROM flagged ORDER BY precedence
), made(ip, ends) AS (
    SELECT ip, min(ends) FROM offers GROUP BY ip
    UNION ALL
    SELECT o.ip, min(o.ends)
    FROM made m JOIN offers o ON o.ip = m.ip AND o.ends >= m.ends + 600
    GROUP BY o.ip
)
SELECT
    ip, to_timestamp(ends) AS listed_at, to_timestamp(ends + 600) AS expires_at,
    first_event_time, detector
FROM made JOIN offers USING (ip, ends)
