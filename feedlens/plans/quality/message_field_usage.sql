SELECT topic, field,
    field IN ('text', 'subreddit', 'score', 'num_comments', 'created_utc', 'timestamp') AS is_known,
    count(*) AS message_count, min(msg_time) AS first_msg_time, max(msg_time) AS last_msg_time
FROM (SELECT topic, msg_time, unnest(list_distinct(json_keys(post))) AS field FROM message_objects)
GROUP BY topic, field
