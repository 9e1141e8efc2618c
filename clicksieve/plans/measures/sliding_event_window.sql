-- uses: window_members
SELECT ip, event_time, category_id, event_type, window_end, to_timestamp(ends - 600) AS window_start
FROM window_members
