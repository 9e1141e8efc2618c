-- uses: window_members, judged_windows
WITH running AS (
    SELECT
        ip, window_end, arrival_time,
        epoch_us(arrival_time) - epoch_us(min(arrival_time) OVER so_far) AS waited,
        count(*) OVER so_far AS amount,
        count(*) FILTER (event_type = 'click') OVER so_far AS clicks,
        count(*) FILTER (event_type = 'view') OVER so_far AS views,
        count(DISTINCT category_id) OVER so_far AS categories
    FROM window_members
    WINDOW so_far AS (PARTITION BY ip, window_end ORDER BY arrival_time)
), detections AS (
    SELECT DISTINCT ON (ip, window_end) *
    FROM running
    WHERE amount > 10 OR categories > 5 OR (views > 0 AND clicks > 3 * views)
    ORDER BY arrival_time
)
SELECT
    ip, window_end,
    arrival_time AS detected_at,
    waited // 1000 AS wait_millis,
    d.amount AS events_until,
    d.clicks AS clicks_until,
    is_bot AS still_flagged
FROM detections d JOIN judged_windows USING (ip, window_end)
