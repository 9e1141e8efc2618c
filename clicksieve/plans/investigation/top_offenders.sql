-- uses: marked_events
SELECT
    event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, ip)::INTEGER AS place,
    ip,
    count(*) AS bot_events,
    count(*) FILTER (event_type = 'click') AS bot_clicks,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS bot_share
FROM marked_events
WHERE is_bot
GROUP BY event_date, ip
QUALIFY place <= 100
