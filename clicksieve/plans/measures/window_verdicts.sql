-- uses: judged_windows
SELECT
    ip, window_end, amount, clicks, views, rate, categories,
    amount > 10 AS by_volume, rate > 3 AS by_ratio, categories > 5 AS by_categories, is_bot
FROM judged_windows
