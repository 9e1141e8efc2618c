-- uses: complete_events
WITH counted AS (
    SELECT
        *,
        (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
        count(*) OVER (PARTITION BY ip, event_date, category_id) AS in_category,
        count(*) OVER (PARTITION BY ip, floor(sent / 60)) AS in_minute
    FROM complete_events
)
SELECT
    ip, event_date,
    count(*) AS amount,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    count(DISTINCT category_id)::INTEGER AS categories,
    first(category_id ORDER BY in_category DESC, category_id) AS top_category,
    entropy(category_id) AS category_entropy,
    count(DISTINCT floor(sent / 60)) AS active_minutes,
    max(in_minute) AS peak_minute_events,
    list_sort(list(arrived - sent))[(count(*) + 1) // 2] AS median_lag_seconds
FROM counted
GROUP BY ip, event_date
