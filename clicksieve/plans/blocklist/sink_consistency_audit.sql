-- uses: write_offers, expiring_entries
WITH checked AS (
    SELECT
        *,
        NOT EXISTS (
            FROM expiring_entries e
            WHERE e.ip = o.ip AND listed_at <= batch_time AND batch_time < expires_at
        ) AS is_missed
    FROM write_offers o
)
SELECT
    ip,
    count(*) AS flaggings,
    count(*) FILTER (is_missed) AS missed,
    min(batch_time) FILTER (is_missed) AS first_missed,
    max(batch_time) FILTER (is_missed) AS last_missed,
    ip IN (SELECT ip FROM expiring_entries) AS ever_listed
FROM checked
GROUP BY ip
HAVING missed > 0
