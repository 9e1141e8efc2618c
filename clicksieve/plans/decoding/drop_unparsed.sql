-- uses: parsed_messages
SELECT msg_partition, msg_offset, msg_value FROM parsed_messages WHERE reason IS NULL
