-- uses: labelled_records, record_listings
SELECT
    ip,
    count(DISTINCT (event_time, category_id, event_type)) AS stored_events,
    count(DISTINCT (event_time, category_id, event_type)) FILTER (is_bot) AS bot_events,
    (SELECT count(*) FROM record_listings l WHERE l.input = 'topic' AND l.ip = r.ip) AS entries
FROM labelled_records r
WHERE input = 'topic'
GROUP BY ip
