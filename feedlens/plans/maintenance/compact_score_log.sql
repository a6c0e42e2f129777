WITH readings AS (
    SELECT subreddit, snapshot_time, max(average_score) AS average_score FROM score_log GROUP BY ALL
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY subreddit ORDER BY snapshot_time)
        - row_number() OVER (PARTITION BY subreddit, average_score ORDER BY snapshot_time) AS island
    FROM readings
)
SELECT subreddit, min(snapshot_time) AS first_logged, max(snapshot_time) AS last_logged,
    average_score,
    lag(average_score) OVER (PARTITION BY subreddit ORDER BY min(snapshot_time)) AS previous_average,
    count(*) AS readings
FROM islands
GROUP BY subreddit, average_score, island
