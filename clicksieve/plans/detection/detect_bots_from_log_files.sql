-- uses: labelled_records
SELECT ip, event_time, category_id, event_type, count(*) // 2 AS copies, bool_or(is_bot) AS is_bot
FROM labelled_records
WHERE input = 'logs'
GROUP BY ALL
