-- uses: half_day_members, half_day_verdicts
SELECT v.batch_no AS batch_id, ip, event_time, category_id, event_type, window_end, is_bot
FROM half_day_verdicts v JOIN half_day_members m USING (ip, window_end)
WHERE m.batch_no <= v.batch_no
