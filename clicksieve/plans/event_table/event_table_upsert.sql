-- uses: current_text_rows
SELECT
    ip_address, category_id, unix_time, event_type,
    coalesce(written.is_bot, kept.is_bot) AS is_bot,
    CASE
        WHEN kept.ip_address IS NULL THEN 'inserted'
        WHEN written.is_bot IS NULL OR written.is_bot = kept.is_bot THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM stored_events kept
FULL JOIN current_text_rows written USING (ip_address, category_id, unix_time, event_type)
