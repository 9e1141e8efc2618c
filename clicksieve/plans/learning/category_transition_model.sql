-- uses: complete_events
WITH moves AS (
    SELECT ip, lag(category_id) OVER in_order AS origin, category_id AS destination
    FROM complete_events
    WINDOW in_order AS (PARTITION BY ip ORDER BY sent, category_id)
    QUALIFY sent - lag(sent) OVER in_order <= 600
), counted AS (
    SELECT
        ip,
        count(*) FILTER (NOT is_bot) OVER (PARTITION BY origin, destination) AS seen,
        count(*) FILTER (NOT is_bot) OVER (PARTITION BY origin) AS departures,
        (SELECT count(DISTINCT category_id) FROM complete_events) AS categories
    FROM moves LEFT JOIN ip_labels USING (ip)
)
SELECT
    ip,
    count(*) AS moves,
    count(*) FILTER (seen = 0) AS unseen_moves,
    avg(-ln((seen + 1) / (departures + categories))) AS surprise
FROM counted
GROUP BY ip
