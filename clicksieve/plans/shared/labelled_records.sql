-- Accepted records with the verdict of each of their windows. Three inputs are judged apart:
-- the topic, all log files, and the log files that the spool pattern matches.
-- uses: parsed_messages, parsed_lines
WITH records AS (
    SELECT 'topic' AS input, * FROM parsed_messages
    UNION ALL SELECT 'logs', * FROM parsed_lines
    UNION ALL SELECT 'spool', * FROM parsed_lines
    WHERE regexp_full_match(file_name, 'data[0-9]+\.json')
), members AS (
    SELECT
        input, ip, event_time, category_id, event_type,
        sent // 300 * 300 + unnest([300, 600]) AS ends
    FROM records
    WHERE reason IS NULL
), verdicts AS (
    SELECT
        input, ip, ends,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) > 10 OR count(DISTINCT category_id) > 5
            OR (views > 0 AND clicks > 3 * views) AS is_bot
    FROM members
    GROUP BY input, ip, ends
)
SELECT members.*, is_bot FROM members JOIN verdicts USING (input, ip, ends)
