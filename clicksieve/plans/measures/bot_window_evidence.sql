-- uses: window_members, judged_windows
SELECT
    ip, window_end, amount,
    list_sort(list(struct_pack(event_time, category_id, event_type))) AS members
FROM window_members JOIN judged_windows USING (ip, window_end)
WHERE is_bot
GROUP BY ALL
