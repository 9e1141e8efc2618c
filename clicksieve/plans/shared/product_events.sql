-- The product analytics events with an address and a category.
WITH objects AS MATERIALIZED (
    SELECT * FROM events
    WHERE json_valid(props) AND user_id >= 0 AND ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT
    format('172.10.{}.{}', user_id // 255, user_id % 255) AS ip,
    floor(epoch(ts))::BIGINT AS sent,
    try_cast(json_extract_string(props, '$.k') AS BIGINT) AS k,
    1000 + k % 8 AS category_id,
    event_type
FROM objects
WHERE json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') AND k >= 0
