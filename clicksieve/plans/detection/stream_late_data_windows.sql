-- uses: timely_members
SELECT ip, window_end, count(*) AS amount, max(batch_no) AS last_batch
FROM timely_members
GROUP BY ALL
