-- Each event with the epoch second of the 10-second batch that first sees it.
-- uses: complete_events
SELECT *, floor(arrived / 10)::BIGINT * 10 + 10 AS batch FROM complete_events
