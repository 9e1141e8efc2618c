-- Each address and batch time with flagged writes, and the least of those events.
SELECT ip, batch_time, min(struct_pack(event_time, category_id, event_type)) AS cause
FROM event_writes
WHERE is_bot
GROUP BY ALL
