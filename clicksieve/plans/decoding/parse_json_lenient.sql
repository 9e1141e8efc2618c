-- uses: parsed_messages
SELECT msg_partition, msg_offset, ip, event_time, category_id, event_type, reason
FROM parsed_messages
WHERE reason IS NULL
UNION ALL BY NAME
SELECT msg_partition, msg_offset, reason FROM parsed_messages WHERE reason IS NOT NULL
