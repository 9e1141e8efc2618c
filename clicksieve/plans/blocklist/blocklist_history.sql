-- uses: judged_windows
WITH RECURSIVE detections AS (
    SELECT * FROM judged_windows WHERE is_bot
), made(ip, listed) AS (
    SELECT ip, min(ends) FROM detections GROUP BY ip
    UNION ALL
    SELECT d.ip, min(ends)
    FROM made m JOIN detections d ON d.ip = m.ip AND ends >= listed + 600
    GROUP BY d.ip
)
SELECT
    m.ip,
    to_timestamp(listed) AS listed_at,
    to_timestamp(listed + 600) AS expires_at,
    arg_min(first_event_time, ends) AS first_event_time,
    count(*) - 1 AS absorbed
FROM made m JOIN detections d ON d.ip = m.ip AND ends >= listed AND ends < listed + 600
GROUP BY ALL
