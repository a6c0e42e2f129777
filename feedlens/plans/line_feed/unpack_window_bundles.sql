SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY received_at, line_id)::INT AS item_no,
    text, subreddit, score, num_comments
FROM lines
