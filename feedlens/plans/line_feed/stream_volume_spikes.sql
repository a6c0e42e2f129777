SELECT window_start, subreddit, count(*) AS post_count,
    coalesce(sum(count(*)) OVER (
        PARTITION BY subreddit ORDER BY window_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 30 MINUTE PRECEDING
    ), 0)::BIGINT AS prior_count
FROM lines
WHERE subreddit IS NOT NULL
GROUP BY window_start, subreddit
QUALIFY post_count >= 5 AND 8 * post_count > prior_count
    AND window_start >= (SELECT min(window_start) + INTERVAL 24 HOUR FROM lines)
