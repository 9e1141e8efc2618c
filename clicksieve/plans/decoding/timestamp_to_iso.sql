-- uses: complete_events
SELECT
    ip,
    regexp_replace(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S'), ':00$', '')
        AS event_iso,
    strftime(arrival_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g+0000') AS arrival_iso
FROM complete_events
