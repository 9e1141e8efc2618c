-- uses: complete_events
WITH steps AS (
    SELECT ip, sent, sent - lag(sent) OVER (PARTITION BY ip ORDER BY sent) AS gap
    FROM (SELECT DISTINCT ip, sent FROM complete_events)
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ip ORDER BY sent)
            - row_number() OVER (PARTITION BY ip, gap ORDER BY sent) AS run
    FROM steps
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY ip, gap) AS frequency,
        count(*) OVER (PARTITION BY ip, gap, run) AS run_length
    FROM runs
    WHERE gap <= 600
)
SELECT
    ip,
    count(*) AS gaps,
    avg(gap) AS mean_gap,
    list_sort(list(gap))[(count(*) + 1) // 2] AS median_gap,
    first(gap ORDER BY frequency DESC, gap) AS modal_gap,
    max(frequency) / count(*) AS modal_share,
    max(run_length) AS longest_run
FROM counted
GROUP BY ip
HAVING gaps >= 10
