WITH posts AS (
    SELECT * FROM listings
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT subreddit, DATE '1970-01-01' + floor(created_utc / 86400)::INT AS created_day,
    row_number() OVER (
        PARTITION BY subreddit, created_day ORDER BY score DESC, post_id)::INT AS rank_no,
    post_id, title, score, num_comments
FROM posts
WHERE created_utc > 0 AND created_utc < 4e9
QUALIFY rank_no <= 3
