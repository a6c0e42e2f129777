SELECT topic, msg_partition, msg_offset, msg_time, text, subreddit, score, num_comments, created_utc
FROM messages
QUALIFY text IS NULL OR subreddit IS NULL OR created_utc IS NULL OR 1 = row_number() OVER (
    PARTITION BY text, subreddit, created_utc ORDER BY msg_time, topic, msg_partition, msg_offset)
