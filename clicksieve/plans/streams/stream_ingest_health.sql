-- uses: parsed_messages
SELECT
    msg_partition,
    to_timestamp(arrived // 600 * 600) AS bucket_start,
    count(*) AS messages,
    count(reason) AS rejected,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
    max(msg_offset) AS max_offset,
    count(*) FILTER (lag > 60) AS late,
    count(*) FILTER (lag < 0) AS future_dated,
    max(lag) AS max_lag_seconds
FROM (SELECT *, if(reason IS NULL, arrived - sent, NULL) AS lag FROM parsed_messages)
GROUP BY ALL
