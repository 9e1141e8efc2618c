-- uses: expiring_entries
SELECT * EXCLUDE (blocked_until), blocked_until IS NOT NULL AS blocked, blocked_until
FROM (
    SELECT
        ip, event_time, category_id, event_type, arrival_time,
        (
            SELECT max(expires_at) FROM expiring_entries e
            WHERE e.ip = a.ip AND listed_at <= arrival_time AND arrival_time < expires_at
        ) AS blocked_until
    FROM ad_events a
)
