SELECT post_id, fetched_at, seen.subreddit,
    count(msg_time) AS message_count, min(msg_time) AS first_msg_time
FROM (SELECT DISTINCT post_id, fetched_at, title, subreddit, created_utc FROM listings) AS seen
LEFT JOIN messages AS sent
    ON text = title AND sent.subreddit = seen.subreddit AND sent.created_utc = seen.created_utc
    AND epoch_us(msg_time) - epoch_us(fetched_at) BETWEEN 0 AND 1800000000
WHERE title IS NOT NULL AND seen.subreddit IS NOT NULL AND seen.created_utc IS NOT NULL
GROUP BY ALL
