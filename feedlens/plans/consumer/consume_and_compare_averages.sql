WITH stored AS (
    SELECT subreddit, score, true AS streamed
    FROM messages
    WHERE topic IN ('posts_1', 'posts_2', 'posts_3')
    UNION ALL
    SELECT subreddit, score, false FROM archives
)
SELECT subreddit,
    avg(score) FILTER (streamed) AS stream_average,
    stream_average AS run_average,
    avg(score) AS batch_average,
    CASE WHEN NOT bool_or(streamed) THEN 'batch_only'
        WHEN batch_average IS NULL OR abs(stream_average - batch_average) <= 1e-9 THEN 'equal'
        ELSE 'differs' END AS status
FROM stored
GROUP BY subreddit
