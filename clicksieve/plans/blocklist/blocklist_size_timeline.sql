-- uses: expiring_entries
WITH listed AS (
    SELECT DISTINCT ip, tick
    FROM (
        SELECT *, date_trunc('minute', listed_at) + to_minutes(unnest(range(11))) AS tick
        FROM expiring_entries
    )
    WHERE listed_at <= tick AND tick < expires_at
)
SELECT l.tick, count(*) AS listed_ips, count(*) FILTER (earlier.ip IS NULL) AS newly_listed
FROM listed l
LEFT JOIN listed earlier ON earlier.ip = l.ip AND earlier.tick = l.tick - INTERVAL 1 MINUTE
GROUP BY l.tick
