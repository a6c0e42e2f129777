SELECT subreddit, created_at::DATE AS created_day,
    count(*) AS post_count, avg(score) AS average_score, max(score) AS max_score,
    count(DISTINCT msg_time::DATE)::INT AS loads, max(msg_time)::DATE AS last_load
FROM messages
WHERE created_at IS NOT NULL
GROUP BY ALL
