-- Each event, and whether it lies in a flagged window of its address.
-- uses: complete_events, judged_windows
SELECT
    e.*,
    DATE '1970-01-01' + floor(sent / 86400)::INTEGER AS event_date,
    EXISTS (
        FROM judged_windows w
        WHERE w.is_bot AND w.ip = e.ip AND e.sent >= w.ends - 600 AND e.sent < w.ends
    ) AS is_bot
FROM complete_events e
