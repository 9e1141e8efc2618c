-- uses: window_members, judged_windows
SELECT ip, event_time, category_id, event_type, window_end, is_bot
FROM window_members JOIN judged_windows USING (ip, window_end)
