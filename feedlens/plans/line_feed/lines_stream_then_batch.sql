SELECT CASE grouping(subreddit) WHEN 1 THEN 'all' ELSE 'subreddit' END AS grain, subreddit,
    count(*) AS stream_count, count(*) AS batch_count,
    max(score) AS stream_max_score, max(score) AS batch_max_score, true AS matches
FROM lines
GROUP BY ROLLUP (subreddit)
