SELECT consumer, topic, msg_day, done_count, waiting_count,
    waits[(done_count + 1) // 2] AS median_seconds,
    waits[(95 * done_count + 99) // 100] AS p95_seconds,
    waits[done_count] AS max_seconds
FROM (
    SELECT consumer, topic, make_timestamp(sent)::DATE AS msg_day,
        count(done) AS done_count, count(*) - count(done) AS waiting_count,
        list_sort(list(greatest(done - sent, 0) // 1000000) FILTER (done IS NOT NULL)) AS waits
    FROM (
        SELECT followers.consumer, m.topic, m.msg_partition, msg_offset,
            epoch_us(msg_time) AS sent, epoch_us(min(committed_at)) AS done
        FROM (SELECT DISTINCT consumer, topic FROM consumer_offsets) AS followers
        JOIN topic_messages AS m ON m.topic = followers.topic
        LEFT JOIN consumer_offsets AS c ON c.consumer = followers.consumer AND c.topic = m.topic
            AND c.msg_partition = m.msg_partition AND committed_offset > msg_offset
        GROUP BY ALL
    )
    GROUP BY ALL
)
