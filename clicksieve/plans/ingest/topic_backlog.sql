SELECT msg_offset, msg_partition, topic, msg_key, msg_value, arrival_time, timestamp_type
FROM topic_messages
