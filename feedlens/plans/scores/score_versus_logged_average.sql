WITH readings AS (
    SELECT subreddit, make_timestamp(epoch_us(snapshot_time)) AS snapshot_time,
        max(average_score) AS logged_average
    FROM score_log
    GROUP BY ALL
)
SELECT text, archives.subreddit, score, ingested_at, snapshot_time, logged_average,
    score > logged_average AS above_average
FROM archives
ASOF LEFT JOIN readings ON archives.subreddit = readings.subreddit AND ingested_at >= snapshot_time
WHERE ingested_at IS NOT NULL AND archives.subreddit IS NOT NULL
