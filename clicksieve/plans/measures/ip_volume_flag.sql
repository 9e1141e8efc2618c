-- uses: batched_events
SELECT
    ip, event_time, category_id, event_type, to_timestamp(batch) AS batch_time,
    count(*) OVER (PARTITION BY ip, batch) AS amount,
    amount > 10 AS is_bot
FROM batched_events
WHERE sent BETWEEN batch AND batch + 10
