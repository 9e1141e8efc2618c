-- Archived events that have all four fields, with both times as epoch seconds.
SELECT
    *,
    floor(epoch(event_time))::BIGINT AS sent,
    floor(epoch(arrival_time))::BIGINT AS arrived
FROM ad_events
WHERE ip IS NOT NULL AND event_time IS NOT NULL
    AND category_id IS NOT NULL AND event_type IS NOT NULL
