-- uses: parsed_messages
WITH passing AS (
    SELECT *, count(*) OVER (PARTITION BY ip, batch) > 10 AS flagged
    FROM (SELECT *, arrived // 10 * 10 + 10 AS batch FROM parsed_messages)
    WHERE strict_reason IS NULL AND sent BETWEEN batch AND batch + 10
)
SELECT
    ip AS ip_address,
    category_id::VARCHAR AS category_id,
    sent::VARCHAR AS unix_time,
    event_type,
    arg_max(flagged, batch)::VARCHAR AS is_bot
FROM passing
GROUP BY ALL
