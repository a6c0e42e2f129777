-- Each step lists the scores that are left, and ends for a subreddit once it removes nothing.
WITH RECURSIVE steps AS (
    SELECT subreddit, score::HUGEINT AS score, 0 AS step FROM archives WHERE score IS NOT NULL
    UNION ALL
    SELECT subreddit, score, step + 1
    FROM (
        SELECT *, count(*) OVER own AS n, sum(score) OVER own AS total,
            sum(score * score) OVER own AS squares
        FROM steps
        WINDOW own AS (PARTITION BY subreddit)
    )
    WHERE (n * score - total) * (n * score - total) <= 9 * (n * squares - total * total)
    QUALIFY count(*) OVER (PARTITION BY subreddit) < n
)
SELECT subreddit, max(count(*)) OVER (PARTITION BY subreddit) AS score_count, count(*) AS kept_count,
    step AS rounds, avg(score) AS clipped_average, max(score)::INT AS max_kept
FROM steps
GROUP BY subreddit, step
QUALIFY step = max(step) OVER (PARTITION BY subreddit)
