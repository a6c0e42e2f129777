SELECT window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY score DESC, received_at, line_id)::INT AS rank_no,
    line_id, text, subreddit, score, num_comments
FROM lines
WHERE score IS NOT NULL
QUALIFY rank_no <= 3
