-- uses: judged_windows, batched_events
WITH flags AS (
    SELECT ip, 'event_time' AS detector FROM judged_windows WHERE is_bot
    UNION ALL
    SELECT ip, 'gated' FROM batched_events
    WHERE sent BETWEEN batch AND batch + 10
    GROUP BY ip, batch HAVING count(*) > 10
    UNION ALL
    SELECT ip, 'arrival' FROM (SELECT ip, arrived // 5 + unnest([1, 2]) AS ends FROM batched_events)
    GROUP BY ip, ends HAVING count(*) > 10
)
SELECT
    ip,
    count(*) FILTER (detector = 'event_time') AS event_time_flags,
    count(*) FILTER (detector = 'gated') AS gated_flags,
    count(*) FILTER (detector = 'arrival') AS arrival_flags,
    count(DISTINCT detector)::INTEGER AS detectors
FROM flags
GROUP BY ip
