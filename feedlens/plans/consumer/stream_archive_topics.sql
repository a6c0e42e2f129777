SELECT topic, msg_partition, msg_offset,
    text, subreddit, score, num_comments, created_utc, ingest_time
FROM messages
WHERE topic IN ('posts_1', 'posts_2', 'posts_3')
