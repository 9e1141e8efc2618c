WITH streamed AS (
    SELECT
        *,
        floor(epoch(event_time))::BIGINT AS sent,
        epoch_us(event_time) - epoch_us(arrival_time) > 60000000 AS is_future,
        dense_rank() OVER (ORDER BY floor(epoch(arrival_time) / 43200)) AS batch_no
    FROM unsynced_events
    WHERE COLUMNS(*) IS NOT NULL
), cutoffs AS (
    SELECT
        batch_no,
        max(max(sent) FILTER (NOT is_future))
            OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 60 AS cutoff
    FROM streamed
    GROUP BY batch_no
), counted AS (
    SELECT
        *,
        len([
            step FOR step IN [300, 600]
            IF NOT is_future AND (cutoff IS NULL OR floor(sent / 300) * 300 + step > cutoff)
        ])::INTEGER AS counted_windows
    FROM streamed JOIN cutoffs USING (batch_no)
)
SELECT
    ip, event_time, category_id, event_type, arrival_time,
    if(is_future, 'future', if(counted_windows = 2, 'on_time', 'late')) AS route,
    counted_windows
FROM counted
