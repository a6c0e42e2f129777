WITH posts AS (
    SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at) = 1
)
SELECT post_id, topic, title, subreddit, created_utc, fetched_at
FROM posts
JOIN routes USING (subreddit)
ANTI JOIN seen_ids USING (post_id)
ANTI JOIN (SELECT text AS title, subreddit, created_utc FROM messages)
    USING (title, subreddit, created_utc)
WHERE title IS NOT NULL AND created_utc IS NOT NULL
