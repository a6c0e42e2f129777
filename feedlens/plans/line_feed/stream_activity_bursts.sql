WITH marked AS (
    SELECT *,
        received_at > INTERVAL 30 MINUTE + lag(received_at, 1, received_at) OVER (
            PARTITION BY subreddit ORDER BY received_at) AS opens_burst
    FROM lines
    WHERE subreddit IS NOT NULL
), numbered AS (
    SELECT *, sum(opens_burst::INT) OVER (PARTITION BY subreddit ORDER BY received_at) AS burst_no
    FROM marked
)
SELECT subreddit, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS post_count, max(score) AS max_score
FROM numbered
GROUP BY subreddit, burst_no
