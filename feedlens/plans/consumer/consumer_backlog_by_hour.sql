WITH passed AS (
    SELECT followers.consumer, m.topic, m.msg_partition, msg_offset,
        epoch_us(msg_time) AS sent, epoch_us(min(committed_at)) AS done
    FROM (SELECT DISTINCT consumer, topic FROM consumer_offsets) AS followers
    JOIN topic_messages AS m ON m.topic = followers.topic
    LEFT JOIN consumer_offsets AS c ON c.consumer = followers.consumer AND c.topic = m.topic
        AND c.msg_partition = m.msg_partition AND committed_offset > msg_offset
    GROUP BY ALL
),
events AS (
    SELECT consumer, topic, sent AS micros, 1 AS change FROM passed
    UNION ALL SELECT consumer, topic, greatest(sent, done), -1 FROM passed WHERE done IS NOT NULL
)
SELECT consumer, topic, date_trunc('hour', make_timestamp(micros)) AS hour_start,
    count(*) FILTER (change = 1) AS sent_count, count(*) FILTER (change = -1) AS done_count,
    (sum(sum(change)) OVER (PARTITION BY consumer, topic ORDER BY hour_start))::BIGINT AS backlog
FROM events
GROUP BY consumer, topic, hour_start
