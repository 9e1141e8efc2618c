-- uses: batched_events
SELECT
    lookback_seconds,
    to_timestamp(arrived // 3600 * 3600) AS arrival_hour,
    count(*) FILTER (sent < batch - lookback_seconds) AS behind,
    count(*) FILTER (sent BETWEEN batch - lookback_seconds AND batch + 10) AS passed,
    count(*) FILTER (sent > batch + 10) AS ahead,
    count(DISTINCT ip)
        - count(DISTINCT ip) FILTER (sent BETWEEN batch - lookback_seconds AND batch + 10)
        AS unseen_ips
FROM batched_events, unnest([0, 10, 60]) l(lookback_seconds)
GROUP BY ALL
