SELECT topic, msg_partition, count(*) AS message_count,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS byte_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, max(msg_time) AS last_msg_time
FROM topic_messages
GROUP BY ALL
