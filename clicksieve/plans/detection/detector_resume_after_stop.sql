-- uses: window_members, judged_windows
SELECT
    ip, window_end, amount,
    count(DISTINCT (event_time, category_id, event_type)) AS distinct_events,
    is_bot
FROM window_members JOIN judged_windows USING (ip, window_end)
GROUP BY ALL
