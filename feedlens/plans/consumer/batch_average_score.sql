SELECT subreddit, avg(score) AS average_score FROM archives GROUP BY ALL
