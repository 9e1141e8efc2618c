-- uses: parsed_messages
SELECT msg_partition, msg_offset, arrival_time, event_time, category_id, ip, event_type
FROM parsed_messages
WHERE reason IS NULL
