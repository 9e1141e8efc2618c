-- uses: record_listings
SELECT ip, listed_at, event_time, category_id, event_type, listing_no
FROM record_listings
WHERE input = 'topic'
