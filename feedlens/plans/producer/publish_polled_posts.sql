WITH taken AS (
    SELECT listings.*, run_id, polled_at, topic
    FROM listings
    JOIN polls USING (poll_id)
    JOIN routes ON routes.subreddit = polls.subreddit
    QUALIFY dense_rank() OVER (
        PARTITION BY poll_id ORDER BY created_utc DESC NULLS LAST, post_id DESC
    ) <= 10 * iteration::BIGINT
)
SELECT run_id, post_id, topic, title AS text, subreddit, score, num_comments, created_utc,
    strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%S.%f') AS ingest_time
FROM taken
QUALIFY rank() OVER (PARTITION BY run_id, post_id ORDER BY polled_at, poll_id) = 1
