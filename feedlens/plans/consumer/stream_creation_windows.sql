WITH placed AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, created_at) AS window_start, score,
        msg_time > window_start + INTERVAL 60 MINUTE AS late
    FROM messages
    WHERE created_at IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end,
    count(*) FILTER (NOT late) AS post_count, count(*) FILTER (late) AS late_count,
    avg(score) FILTER (NOT late) AS average_score, max(score) FILTER (NOT late) AS max_score
FROM placed
GROUP BY ALL
