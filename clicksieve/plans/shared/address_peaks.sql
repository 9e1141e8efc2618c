-- The greatest measures of each reviewed address in any window.
-- uses: judged_windows
SELECT
    ip, l.is_bot, reviewed_at,
    max(amount) AS amount, coalesce(max(rate), 0) AS rate, max(categories) AS categories
FROM judged_windows JOIN ip_labels l USING (ip)
WHERE l.is_bot IS NOT NULL
GROUP BY ALL
