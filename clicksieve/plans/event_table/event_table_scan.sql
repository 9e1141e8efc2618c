-- uses: current_labels
SELECT
    ip, event_time, category_id, event_type,
    count(*) AS window_count, bool_or(is_bot) AS is_bot, max(batch_id) AS last_batch_id
FROM current_labels
GROUP BY ALL
