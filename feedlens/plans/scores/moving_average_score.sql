SELECT DISTINCT subreddit, created_day,
    count(*) OVER (PARTITION BY subreddit, created_day) AS post_count,
    avg(score) OVER (PARTITION BY subreddit, created_day) AS day_average,
    avg(score) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS week_average,
    avg(score) OVER days AS running_average
FROM archives
WHERE created_day IS NOT NULL
WINDOW days AS (PARTITION BY subreddit ORDER BY created_day)
