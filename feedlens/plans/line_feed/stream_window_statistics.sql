SELECT window_start, window_end, subreddit, count(*) AS post_count,
    row_number() OVER (
        PARTITION BY window_start ORDER BY count(*) DESC, subreddit NULLS LAST)::INT AS rank_no,
    sum(count(*)) OVER (PARTITION BY window_start)::BIGINT AS window_post_count,
    max(max(score)) OVER (PARTITION BY window_start) AS window_max_score
FROM lines
GROUP BY window_start, window_end, subreddit
