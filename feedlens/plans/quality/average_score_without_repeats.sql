WITH marked AS (
    SELECT subreddit, score,
        row_number() OVER (
            PARTITION BY text, subreddit, created_utc
            ORDER BY ingested_at NULLS LAST, score NULLS LAST) = 1 AS is_first
    FROM archives
    WHERE text IS NOT NULL AND subreddit IS NOT NULL AND created_utc IS NOT NULL
)
SELECT subreddit, count(*) AS row_count, count(*) FILTER (is_first) AS post_count,
    avg(score) AS raw_average, avg(score) FILTER (is_first) AS post_average
FROM marked
GROUP BY subreddit
