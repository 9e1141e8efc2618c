-- uses: parsed_messages
SELECT msg_partition, msg_offset, msg_value, reason FROM parsed_messages WHERE reason IS NOT NULL
