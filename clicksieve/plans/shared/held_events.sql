-- Each event that some batch admits when early events are held over, with the first such batch.
-- uses: batched_events
SELECT
    *,
    sent > batch + 10 AS carried,
    to_timestamp(if(carried, ceil((sent - 10) / 10) * 10, batch)) AS batch_time
FROM batched_events
WHERE sent >= batch
