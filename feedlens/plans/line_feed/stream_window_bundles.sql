SELECT window_start, window_end,
    list(text ORDER BY received_at, line_id) AS texts,
    list(subreddit ORDER BY received_at, line_id) AS subreddits,
    list(score ORDER BY received_at, line_id) AS scores,
    list(num_comments ORDER BY received_at, line_id) AS comment_counts
FROM lines
GROUP BY ALL
