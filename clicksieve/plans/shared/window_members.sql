-- Each event once for each of its two sliding windows.
-- uses: complete_events
SELECT *, to_timestamp(ends) AS window_end
FROM (SELECT *, floor(sent / 300)::BIGINT * 300 + unnest([300, 600]) AS ends FROM complete_events)
