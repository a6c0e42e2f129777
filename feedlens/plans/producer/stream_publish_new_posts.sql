SELECT post_id, topic, title AS text, subreddit, score, num_comments, created_utc,
    strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%S.%f') AS ingest_time
FROM listings
JOIN routes USING (subreddit)
ANTI JOIN seen_ids USING (post_id)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at) = 1
