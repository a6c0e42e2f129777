WITH logged AS (
    SELECT subreddit, max(average_score) AS logged_average, true AS in_log
    FROM score_log
    WHERE snapshot_time = (SELECT max(snapshot_time) FROM score_log)
    GROUP BY subreddit
), stored AS (
    SELECT subreddit, avg(score) AS batch_average, true AS in_archive FROM archives GROUP BY subreddit
)
SELECT coalesce(logged.subreddit, stored.subreddit) AS subreddit, logged_average, batch_average,
    CASE WHEN in_archive IS NULL THEN 'log_only'
        WHEN in_log IS NULL THEN 'archive_only'
        WHEN logged_average IS NULL AND batch_average IS NULL THEN 'equal'
        WHEN abs(logged_average - batch_average) <= 1e-9 THEN 'equal'
        ELSE 'differs' END AS status
FROM logged FULL JOIN stored ON logged.subreddit IS NOT DISTINCT FROM stored.subreddit
