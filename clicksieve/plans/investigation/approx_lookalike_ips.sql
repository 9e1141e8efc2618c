-- uses: complete_events
WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS size
    FROM (SELECT DISTINCT ip, floor(sent / 3600) AS hour_no, category_id FROM complete_events)
    QUALIFY size >= 10
)
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints a JOIN footprints b USING (hour_no, category_id)
WHERE a.ip < b.ip
GROUP BY a.ip, b.ip, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
