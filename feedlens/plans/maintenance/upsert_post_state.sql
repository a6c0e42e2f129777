SELECT post_id, title, subreddit, score, num_comments, created_utc,
    first_value(score) OVER (PARTITION BY post_id ORDER BY fetched_at) AS first_score,
    max(score) OVER (PARTITION BY post_id) AS max_score,
    min(fetched_at) OVER (PARTITION BY post_id) AS first_seen,
    fetched_at AS last_seen
FROM listings
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
