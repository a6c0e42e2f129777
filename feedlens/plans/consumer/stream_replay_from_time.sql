WITH starts AS (
    SELECT topic, msg_partition, min(msg_offset) AS start_offset
    FROM messages
    WHERE msg_time >= (SELECT max(msg_time) - INTERVAL 48 HOUR FROM messages)
    GROUP BY ALL
)
SELECT subreddit, count(*) AS post_count, avg(score) AS average_score
FROM messages JOIN starts USING (topic, msg_partition)
WHERE msg_offset >= start_offset
GROUP BY ALL
