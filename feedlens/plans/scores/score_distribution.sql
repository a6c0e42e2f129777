WITH sorted AS (
    SELECT subreddit, count(*) AS n, list(score ORDER BY score) AS scores,
        stddev_samp(score) AS score_stddev
    FROM archives
    WHERE score IS NOT NULL
    GROUP BY subreddit
)
SELECT subreddit, n AS score_count, scores[1] AS min_score,
    scores[(25 * n + 99) // 100] AS p25, scores[(50 * n + 99) // 100] AS p50,
    scores[(75 * n + 99) // 100] AS p75, scores[(99 * n + 99) // 100] AS p99,
    scores[n] AS max_score, score_stddev
FROM sorted
