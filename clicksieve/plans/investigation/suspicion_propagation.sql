-- uses: complete_events
WITH RECURSIVE links AS (
    SELECT DISTINCT
        ip, category_id, floor(sent / 600) AS span,
        ip IN (SELECT ip FROM ip_labels WHERE is_bot) AS is_seed
    FROM complete_events
    WHERE event_type = 'click'
), scores(iteration, ip, score) AS (
    SELECT DISTINCT 0, ip, is_seed::DOUBLE FROM links
    UNION ALL
    SELECT iteration + 1, ip, 0.85 * avg(target_score) + if(is_seed, 0.15, 0)
    FROM (
        SELECT *, avg(score) OVER (PARTITION BY category_id, span) AS target_score
        FROM scores JOIN links USING (ip)
        WHERE iteration < 10
    )
    GROUP BY iteration, ip, is_seed
)
SELECT ip, is_seed, count(*) AS targets, score
FROM scores JOIN links USING (ip)
WHERE iteration = 10
GROUP BY ALL
