WITH pairs AS (
    SELECT topic, lag(msg_time) OVER (PARTITION BY topic ORDER BY msg_time) AS silent_from,
        msg_time AS silent_until
    FROM topic_messages
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM pairs
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 1800000000
