-- The blocklist entries that each input's flagged windows make, with the least event of each.
-- uses: labelled_records
WITH RECURSIVE offers AS (
    SELECT
        input, ip, ends,
        min(struct_pack(event_time, category_id, event_type)) AS cause
    FROM labelled_records
    WHERE is_bot
    GROUP BY ALL
), made(input, ip, ends, listing_no) AS (
    SELECT input, ip, min(ends), 1::BIGINT FROM offers GROUP BY input, ip
    UNION ALL
    SELECT o.input, o.ip, min(o.ends), listing_no + 1
    FROM made m JOIN offers o ON o.input = m.input AND o.ip = m.ip AND o.ends >= m.ends + 600
    GROUP BY o.input, o.ip, listing_no
)
SELECT
    input, ip, listing_no, unnest(cause),
    to_timestamp(ends) AS listed_at, to_timestamp(ends + 600) AS expires_at
FROM made JOIN offers USING (input, ip, ends)
