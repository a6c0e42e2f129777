SELECT if(is_late, 'late', 'counted') AS kind, window_start, window_end, subreddit,
    if(is_late, line_id, NULL) AS line_id, count(*) AS post_count, max(score) AS max_score
FROM (
    SELECT *, max(received_at) OVER (
        ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) >= window_end + INTERVAL 30 MINUTE AS is_late
    FROM lines
)
GROUP BY ALL
