SELECT title_key, origin, count(DISTINCT subreddit) AS subreddit_count,
    count(DISTINCT (subreddit, created_utc)) AS post_count,
    min(created_utc) AS first_created_utc, max(created_utc) AS last_created_utc,
    max(score) AS max_score
FROM titled
GROUP BY title_key, origin
HAVING subreddit_count > 1
