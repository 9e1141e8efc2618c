-- uses: expiring_entries
SELECT
    ip,
    count(*) FILTER (NOT live) AS expired_entries,
    bool_or(live) AS is_listed,
    first(first_event_time ORDER BY listed_at, first_event_time) FILTER (live) AS first_event_time,
    min(expires_at) FILTER (live) AS expires_at
FROM (SELECT *, max(listed_at) OVER () < expires_at AS live FROM expiring_entries)
GROUP BY ip
