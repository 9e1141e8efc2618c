-- uses: parsed_messages
SELECT msg_partition, msg_offset, span FROM parsed_messages
