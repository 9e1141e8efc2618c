-- The distinct blocklist entries with their expiry.
SELECT DISTINCT *, listed_at + INTERVAL 10 MINUTE AS expires_at FROM blocklist_entries
