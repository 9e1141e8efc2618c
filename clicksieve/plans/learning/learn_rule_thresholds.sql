-- A best volume limit is always the greatest one or lies just below a peak that occurs.
-- uses: address_peaks
WITH reviewed AS (
    SELECT
        if(reviewed_at < TIMESTAMPTZ '2024-03-09 00:00:00+00', 'train', 'held_out') AS label_use,
        is_bot, amount, ceil(rate) AS rate, categories, count(*) AS ips
    FROM address_peaks
    GROUP BY ALL
), grid AS (
    FROM (SELECT amount - 1 FROM reviewed WHERE amount BETWEEN 2 AND 1000 UNION SELECT 1000)
            e(max_events),
        range(1, 21) r(max_ratio),
        range(1, 51) c(max_categories),
        unnest(['train', 'held_out']) u(label_use)
), scored AS (
    SELECT
        label_use,
        max_events::INTEGER AS max_events,
        max_ratio::INTEGER AS max_ratio,
        max_categories::INTEGER AS max_categories,
        sum(if(flagged AND is_bot, ips, 0))::BIGINT AS tp,
        sum(if(flagged AND NOT is_bot, ips, 0))::BIGINT AS fp,
        sum(if(NOT flagged AND is_bot, ips, 0))::BIGINT AS fn,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (
        SELECT *, amount > max_events OR rate > max_ratio OR categories > max_categories AS flagged
        FROM grid LEFT JOIN reviewed USING (label_use)
    )
    GROUP BY label_use, max_events, max_ratio, max_categories
), best AS (
    FROM scored
    WHERE label_use = 'train'
    ORDER BY f1 DESC, max_events DESC, max_ratio DESC, max_categories DESC
    LIMIT 1
)
FROM scored SEMI JOIN best USING (max_events, max_ratio, max_categories)
