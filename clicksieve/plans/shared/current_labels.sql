-- The verdict of each event and window in its latest batch.
SELECT
    ip, event_time, category_id, event_type, window_end, batch_id,
    bool_or(is_bot IS TRUE) AS is_bot,
    any_value(writes) - 1 AS dropped
FROM (
    SELECT *, count(*) OVER versions AS writes
    FROM event_writes
    WINDOW versions AS (PARTITION BY ip, event_time, category_id, event_type, window_end)
    QUALIFY batch_id = max(batch_id) OVER versions
)
GROUP BY ALL
