SELECT list_position(['posts_1', 'posts_2', 'posts_3'], topic) AS archive_no,
    text, subreddit, score, num_comments, created_utc, ingest_time
FROM messages
WHERE archive_no IS NOT NULL
    AND (coalesce(text, subreddit, ingest_time) IS NOT NULL
        OR coalesce(score, num_comments, created_utc) IS NOT NULL)
EXCEPT
SELECT * FROM archive_rows
