-- The entries that the journal's offers make in an empty blocklist.
-- uses: write_offers
WITH RECURSIVE made(ip, batch_time, listing_no) AS (
    SELECT ip, min(batch_time), 1::BIGINT FROM write_offers GROUP BY ip
    UNION ALL
    SELECT o.ip, min(o.batch_time), listing_no + 1
    FROM made m
    JOIN write_offers o ON o.ip = m.ip AND o.batch_time >= m.batch_time + INTERVAL 10 MINUTE
    GROUP BY o.ip, listing_no
)
SELECT ip, batch_time AS listed_at, unnest(cause), listing_no
FROM made JOIN write_offers USING (ip, batch_time)
