-- uses: complete_events
WITH choices(length_seconds, slide_seconds) AS (
    VALUES (60, 30), (600, 60), (600, 300), (600, 600), (3600, 1800)
), members AS MATERIALIZED (
    SELECT
        *,
        floor(sent / slide_seconds) + unnest(range(length_seconds // slide_seconds)) AS window_no
    FROM (SELECT *, row_number() OVER () AS event_no FROM complete_events), choices
), verdicts AS (
    SELECT
        length_seconds, slide_seconds, ip, window_no,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) > 10 OR count(DISTINCT category_id) > 5
            OR (views > 0 AND clicks > 3 * views) AS is_bot
    FROM members
    GROUP BY length_seconds, slide_seconds, ip, window_no
)
SELECT
    length_seconds, slide_seconds,
    count(DISTINCT (ip, window_no)) FILTER (ip IS NOT NULL) AS ip_windows,
    count(DISTINCT (ip, window_no)) FILTER (is_bot) AS flagged_windows,
    count(DISTINCT ip) FILTER (is_bot) AS flagged_ips,
    count(DISTINCT event_no) FILTER (is_bot) AS flagged_events
FROM choices
LEFT JOIN members USING (length_seconds, slide_seconds)
LEFT JOIN verdicts USING (length_seconds, slide_seconds, ip, window_no)
GROUP BY ALL
