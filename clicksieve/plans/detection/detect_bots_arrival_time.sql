-- uses: parsed_messages
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY ip, ends) > 10 AS flagged
    FROM (SELECT *, arrived // 5 * 5 + unnest([5, 10]) AS ends FROM parsed_messages)
    WHERE strict_reason IS NULL
)
SELECT
    ip AS ip_address,
    category_id::VARCHAR AS category_id,
    regexp_replace(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S'), ':00$', '')
        AS unix_time,
    event_type,
    arg_max(flagged, ends)::VARCHAR AS is_bot
FROM members
GROUP BY ALL
