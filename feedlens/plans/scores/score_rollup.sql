SELECT ['subreddit_day', 'subreddit', 'day', 'all'][grouping(subreddit, created_day) + 1] AS grain,
    subreddit, created_day,
    count(*) AS post_count, avg(score) AS average_score, max(score) AS max_score
FROM archives
GROUP BY CUBE (subreddit, created_day)
HAVING count(*) > 0
