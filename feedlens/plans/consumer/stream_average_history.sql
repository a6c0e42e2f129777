WITH days AS (SELECT DISTINCT msg_time::DATE AS trigger_day FROM messages)
SELECT trigger_day, subreddit, count(*) AS post_count, avg(score) AS average_score
FROM messages JOIN days ON msg_time::DATE <= trigger_day
GROUP BY ALL
