-- uses: complete_events, judged_windows
SELECT ip, window_end, amount, clicks, views, categories
FROM judged_windows
WHERE is_bot AND ends + 60 <= (SELECT max(sent) FROM complete_events)
