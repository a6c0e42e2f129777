WITH posts AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY created_utc DESC NULLS LAST, post_id DESC)::INT AS rank_no,
    post_id, title, score, num_comments, created_utc
FROM posts
QUALIFY rank_no <= 10
