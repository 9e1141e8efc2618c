-- uses: marked_events
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date) AS cohort_ips
    FROM (SELECT ip, min(event_date) AS cohort_date FROM marked_events WHERE is_bot GROUP BY ip)
)
SELECT
    cohort_date, event_date, cohort_ips,
    count(DISTINCT ip) AS active_ips,
    count(DISTINCT ip) FILTER (is_bot) AS flagged_ips
FROM cohorts JOIN marked_events USING (ip)
WHERE event_date >= cohort_date
GROUP BY ALL
