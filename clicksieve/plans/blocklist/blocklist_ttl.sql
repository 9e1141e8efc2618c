-- uses: write_listings
SELECT ip, listed_at, event_time AS first_event_time, listed_at + INTERVAL 10 MINUTE AS expires_at
FROM write_listings
