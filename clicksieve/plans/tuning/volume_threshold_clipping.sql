-- uses: judged_windows
WITH RECURSIVE counts AS (
    SELECT hour(window_end AT TIME ZONE 'UTC')::INTEGER AS hour_of_day, amount FROM judged_windows
), passes(hour_of_day, rounds, threshold, kept, greatest_kept) AS (
    SELECT hour_of_day, 1, avg(amount) + 3 * stddev_pop(amount), count(*), max(amount)
    FROM counts
    GROUP BY hour_of_day
    UNION ALL
    SELECT hour_of_day, rounds + 1, avg(amount) + 3 * stddev_pop(amount), count(*), max(amount)
    FROM passes JOIN counts USING (hour_of_day)
    WHERE greatest_kept > threshold + 1e-9 AND amount <= threshold + 1e-9
    GROUP BY hour_of_day, rounds
)
SELECT
    hour_of_day,
    arg_max(threshold, rounds) AS threshold,
    max(rounds) AS rounds,
    min(kept) AS kept,
    max(kept) - min(kept) AS removed
FROM passes
GROUP BY hour_of_day
