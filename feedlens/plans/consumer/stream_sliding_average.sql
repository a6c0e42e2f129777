WITH placed AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, msg_time) - to_minutes(unnest([0, 10, 20])) AS window_start,
        subreddit, score
    FROM messages
)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, subreddit,
    count(*) AS post_count, avg(score) AS average_score
FROM placed
GROUP BY ALL
