WITH posts AS (
    SELECT first(subreddit ORDER BY fetched_at) AS subreddit,
        arg_min(score, fetched_at) AS first_score, arg_max(score, fetched_at) AS latest_score
    FROM listings
    WHERE score IS NOT NULL
    GROUP BY post_id
)
SELECT subreddit, count(*) AS post_count,
    count(*) FILTER (first_score <> latest_score) AS changed_count,
    avg(first_score) AS first_average, avg(latest_score) AS latest_average
FROM posts
GROUP BY subreddit
