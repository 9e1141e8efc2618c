-- uses: parsed_messages
SELECT msg_partition, msg_offset, ip, event_time, category_id, event_type, strict_reason AS reason
FROM parsed_messages
WHERE strict_reason IS NULL
UNION ALL BY NAME
SELECT msg_partition, msg_offset, strict_reason AS reason
FROM parsed_messages
WHERE strict_reason IS NOT NULL
