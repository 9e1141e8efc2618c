-- uses: batched_events
WITH marks AS (
    SELECT
        batch,
        max(max(sent)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS mark
    FROM batched_events
    GROUP BY batch
), losses AS (
    SELECT
        allowance_seconds,
        (arrival_time AT TIME ZONE 'UTC')::DATE AS arrival_date,
        floor(sent / 300) * 300 + allowance_seconds AS pane_limit,
        if(pane_limit + 300 <= mark, 1, 0) + if(pane_limit + 600 <= mark, 1, 0) AS lost
    FROM batched_events JOIN marks USING (batch),
        unnest([0, 60, 600, 3600, 86400]) a(allowance_seconds)
)
SELECT
    allowance_seconds, arrival_date,
    count(*) FILTER (lost = 0) AS kept_both,
    count(*) FILTER (lost = 1) AS lost_one,
    count(*) FILTER (lost = 2) AS lost_both
FROM losses
GROUP BY ALL
