SELECT archive_no, text, subreddit, score, num_comments, created_utc, ingest_time,
    ingested_at, ingested_at::DATE AS ingest_day, count(*) AS copies
FROM archives
GROUP BY ALL
