-- All pairs of addresses that share at least 5 slots and half of their union.
-- uses: complete_events
WITH slots AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS size
    FROM (SELECT DISTINCT ip, sent, category_id FROM complete_events)
)
SELECT
    a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_slots, a.size AS slots_a, b.size AS slots_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM slots a JOIN slots b USING (sent, category_id)
WHERE a.ip < b.ip
GROUP BY a.ip, b.ip, a.size, b.size
HAVING shared_slots >= 5 AND similarity >= 0.5
