SELECT messages.topic, subreddit, routes.topic AS expected_topic,
    CASE WHEN routes.topic IS NULL THEN 'no_route' ELSE 'wrong_topic' END AS problem,
    count(*) AS message_count, min(msg_time) AS first_msg_time, max(msg_time) AS last_msg_time
FROM messages LEFT JOIN routes USING (subreddit)
WHERE subreddit IS NOT NULL AND messages.topic IS DISTINCT FROM routes.topic
GROUP BY ALL
