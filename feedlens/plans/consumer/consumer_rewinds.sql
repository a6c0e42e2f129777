SELECT *, (
    SELECT count(*) FROM topic_messages AS m
    WHERE m.topic = steps.topic AND m.msg_partition = steps.msg_partition
        AND msg_offset >= to_offset AND msg_offset < from_offset
) AS reread_messages
FROM (
    SELECT consumer, topic, msg_partition, commit_id, committed_at,
        lag(committed_offset) OVER (
            PARTITION BY consumer, topic, msg_partition ORDER BY committed_at, commit_id
        ) AS from_offset,
        committed_offset AS to_offset
    FROM consumer_offsets
    QUALIFY to_offset < from_offset
) AS steps
