-- This states the result for windows of up to 10,000 distinct events, which are one part.
-- uses: window_members
SELECT
    ip, window_end, 0::BIGINT AS part, 1::BIGINT AS parts,
    sum(copies)::BIGINT AS amount,
    list_sort(list(struct_pack(event_time, category_id, event_type, copies))) AS members
FROM (
    SELECT ip, window_end, event_time, category_id, event_type, count(*) AS copies
    FROM window_members
    GROUP BY ALL
)
GROUP BY ALL
