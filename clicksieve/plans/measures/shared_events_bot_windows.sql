-- uses: product_events
SELECT
    ip,
    to_timestamp(end_day * 86400) AS window_end,
    count(*) AS amount,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'view') AS views,
    clicks / nullif(views, 0) AS rate,
    count(DISTINCT category_id)::INTEGER AS categories,
    amount > 10 AS by_volume,
    rate > 3 AS by_ratio,
    categories > 5 AS by_categories
FROM (SELECT *, floor(sent / 86400) + unnest([1, 2]) AS end_day FROM product_events)
GROUP BY ip, end_day
HAVING by_volume OR by_ratio OR by_categories
