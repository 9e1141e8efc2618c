-- uses: window_members, judged_windows
SELECT
    ip, window_end,
    to_timestamp(floor(sent / 60) * 60) AS page_start,
    sum(copies)::BIGINT AS amount,
    list_sort(list(struct_pack(event_time, category_id, event_type, copies))) AS members
FROM (
    SELECT ip, window_end, sent, event_time, category_id, event_type, count(*) AS copies
    FROM window_members JOIN judged_windows USING (ip, window_end)
    WHERE is_bot
    GROUP BY ALL
)
GROUP BY ALL
