SELECT subreddit, isodow(created_at)::INT AS weekday_no, hour(created_at)::INT AS hour_no,
    count(*) AS post_count, count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS post_share,
    avg(score) AS average_score
FROM archives
WHERE created_at IS NOT NULL
GROUP BY subreddit, weekday_no, hour_no
