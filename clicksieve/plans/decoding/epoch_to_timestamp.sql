SELECT
    ip_address, category_id, unix_time, event_type,
    to_timestamp(if(unix_time::DOUBLE <= 253402300799, unix_time::DOUBLE, NULL)) AS event_time
FROM stored_events
WHERE regexp_full_match(unix_time, '[0-9]+')
