WITH delays AS (
    SELECT subreddit, (epoch(date_trunc('second', ingested_at)) - epoch(created_at))::BIGINT AS delay
    FROM archives
    WHERE delay IS NOT NULL
), sorted AS (
    SELECT subreddit, count(*) FILTER (delay >= 0) AS n, count(*) FILTER (delay < 0) AS negative_count,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS ascending
    FROM delays
    GROUP BY subreddit
)
SELECT subreddit, n AS post_count, negative_count, ascending[(n + 1) // 2] AS median_seconds,
    ascending[(95 * n + 99) // 100] AS p95_seconds, ascending[n] AS max_seconds
FROM sorted
