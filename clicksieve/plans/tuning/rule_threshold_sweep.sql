-- uses: address_peaks
WITH grid AS (
    FROM unnest([5, 10, 20, 50, 1000]) e(max_events),
        unnest([2, 3, 5]) r(max_ratio),
        unnest([3, 5, 10]) c(max_categories)
), judged AS (
    SELECT *, amount > max_events OR rate > max_ratio OR categories > max_categories AS flagged
    FROM grid LEFT JOIN address_peaks ON true
)
SELECT
    max_events, max_ratio, max_categories,
    count(*) FILTER (flagged AND is_bot) AS tp,
    count(*) FILTER (flagged AND NOT is_bot) AS fp,
    count(*) FILTER (NOT flagged AND is_bot) AS fn,
    count(*) FILTER (NOT flagged AND NOT is_bot) AS tn,
    tp / nullif(tp + fp, 0) AS bot_precision,
    tp / nullif(tp + fn, 0) AS bot_recall
FROM judged
GROUP BY max_events, max_ratio, max_categories
