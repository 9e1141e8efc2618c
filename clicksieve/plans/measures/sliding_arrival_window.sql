-- uses: complete_events
SELECT ip, to_timestamp(ends) AS window_end, count(*) AS amount, amount > 10 AS is_bot
FROM (SELECT ip, arrived // 5 * 5 + unnest([5, 10]) AS ends FROM complete_events)
GROUP BY ip, ends
