-- uses: judged_windows
SELECT *, ip_windows / sum(ip_windows) OVER (PARTITION BY window_date) AS window_share
FROM (
    SELECT
        (window_end AT TIME ZONE 'UTC')::DATE AS window_date,
        amount > 10 AS by_volume,
        (rate > 3) IS TRUE AS by_ratio,
        categories > 5 AS by_categories,
        count(*) AS ip_windows,
        count(DISTINCT ip) AS ips,
        sum(amount)::BIGINT AS amount
    FROM judged_windows
    GROUP BY ALL
)
