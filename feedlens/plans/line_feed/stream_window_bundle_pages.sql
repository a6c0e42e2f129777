SELECT window_start, window_end, ((place - 1) // 50 + 1)::INT AS page_no,
    list(text ORDER BY place) AS texts,
    list(subreddit ORDER BY place) AS subreddits,
    list(score ORDER BY place) AS scores,
    list(num_comments ORDER BY place) AS comment_counts
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY received_at, line_id) AS place
    FROM lines
)
GROUP BY ALL
