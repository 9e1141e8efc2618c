-- uses: complete_events
SELECT DISTINCT
    ip AS ip_address,
    category_id::VARCHAR AS category_id,
    event_type,
    strftime(utc, '%Y-%m-%d %H:%M:%S') AS time_plain,
    sent::VARCHAR AS time_epoch,
    sent * 1000 AS epoch_millis,
    regexp_replace(strftime(utc, '%Y-%m-%dT%H:%M:%S'), ':00$', '') AS time_iso,
    strftime(utc, '%Y-%m-%dT%H:%M:%S.000+0000') AS time_iso_zoned
FROM (SELECT *, event_time AT TIME ZONE 'UTC' AS utc FROM complete_events)
