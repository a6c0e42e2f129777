SELECT window_start, window_end, count(*) AS post_count, max(score) AS max_score
FROM lines
WHERE window_end <= (SELECT max(received_at) - INTERVAL 30 MINUTE FROM lines)
GROUP BY ALL
