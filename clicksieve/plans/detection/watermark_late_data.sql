-- uses: judged_windows, timely_members
SELECT ip, window_end, amount AS sent, amount - coalesce(counted, 0) AS dropped
FROM judged_windows
LEFT JOIN (SELECT ip, window_end, count(*) AS counted FROM timely_members GROUP BY ALL)
    USING (ip, window_end)
WHERE dropped > 0
