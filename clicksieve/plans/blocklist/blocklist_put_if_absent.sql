-- uses: write_offers, expiring_entries
WITH RECURSIVE unopposed AS (
    SELECT * FROM write_offers o
    WHERE NOT EXISTS (
        FROM expiring_entries e
        WHERE e.ip = o.ip AND listed_at <= batch_time AND batch_time < expires_at
    )
), made(ip, batch_time) AS (
    SELECT ip, min(batch_time) FROM unopposed GROUP BY ip
    UNION ALL
    SELECT o.ip, min(o.batch_time)
    FROM made m
    JOIN unopposed o ON o.ip = m.ip AND o.batch_time >= m.batch_time + INTERVAL 10 MINUTE
    GROUP BY o.ip
)
SELECT ip, listed_at, first_event_time, expires_at, false AS is_new FROM expiring_entries
UNION ALL
SELECT ip, batch_time, cause.event_time, batch_time + INTERVAL 10 MINUTE, true
FROM made JOIN unopposed USING (ip, batch_time)
