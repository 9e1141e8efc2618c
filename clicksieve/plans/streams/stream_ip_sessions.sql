-- uses: complete_events
WITH silences AS (
    SELECT *, sent - lag(sent) OVER (PARTITION BY ip ORDER BY sent) AS silence FROM complete_events
), numbered AS (
    SELECT *, count(*) FILTER (silence > 600) OVER (PARTITION BY ip ORDER BY sent) AS session_no
    FROM silences
)
SELECT
    ip,
    min(event_time) AS session_start,
    max(event_time) AS last_event_time,
    count(*) AS amount,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    count(DISTINCT category_id)::INTEGER AS categories,
    amount > 10 OR categories > 5 OR (views > 0 AND clicks > 3 * views) AS is_bot
FROM numbered
GROUP BY ip, session_no
