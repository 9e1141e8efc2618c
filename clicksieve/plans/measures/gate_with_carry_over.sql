-- uses: held_events
SELECT
    ip, batch_time, count(*) AS amount, count(*) FILTER (carried) AS carried, amount > 10 AS is_bot
FROM held_events
GROUP BY ip, batch_time
