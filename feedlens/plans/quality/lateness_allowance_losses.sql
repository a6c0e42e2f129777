WITH lags AS (
    SELECT topic,
        max(created_utc) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
            - created_utc AS lag_seconds
    FROM messages
    WHERE created_utc > 0 AND created_utc <= epoch_us(msg_time) / 1e6
)
SELECT topic, allowance_minutes, count(*) AS post_count,
    count(*) FILTER (lag_seconds > 60 * allowance_minutes) AS late_count,
    late_count / post_count AS late_share
FROM (SELECT *, unnest([1, 5, 30, 120, 1440]) AS allowance_minutes FROM lags)
GROUP BY topic, allowance_minutes
