-- uses: window_members, judged_windows
WITH quiet AS (
    SELECT ip, window_end, category_id, event_type
    FROM window_members JOIN judged_windows USING (ip, window_end)
    WHERE NOT is_bot AND regexp_full_match(ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
)
SELECT
    regexp_replace(ip, '\d+$', '0/24') AS subnet,
    window_end,
    count(DISTINCT ip) AS ips,
    count(*) AS amount,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    count(DISTINCT category_id)::INTEGER AS categories
FROM quiet
GROUP BY subnet, window_end
HAVING ips >= 5 AND (amount > 10 OR categories > 5 OR (views > 0 AND clicks > 3 * views))
