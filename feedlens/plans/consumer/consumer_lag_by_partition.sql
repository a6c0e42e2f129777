SELECT consumer, topic, msg_partition, committed_offset, committed_at,
    max(msg_offset) AS last_offset,
    count(msg_offset) FILTER (committed_offset IS NULL OR msg_offset >= committed_offset)
        AS lag_messages,
    coalesce((epoch_us(max(msg_time)) - epoch_us(
        min(msg_time) FILTER (committed_offset IS NULL OR msg_offset >= committed_offset)
    )) / 60e6, 0) AS lag_minutes
FROM (SELECT DISTINCT consumer, topic FROM consumer_offsets)
JOIN (
    SELECT topic, msg_partition FROM consumer_offsets
    UNION SELECT topic, msg_partition FROM topic_messages
) USING (topic)
LEFT JOIN (
    SELECT * FROM consumer_offsets
    QUALIFY row_number() OVER (
        PARTITION BY consumer, topic, msg_partition ORDER BY committed_at DESC, commit_id DESC
    ) = 1
) USING (consumer, topic, msg_partition)
LEFT JOIN topic_messages USING (topic, msg_partition)
GROUP BY ALL
