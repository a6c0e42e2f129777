-- Walks start in every subreddit. After 200 steps less than 1e-14 of them is still under way.
WITH RECURSIVE pointers AS (
    SELECT subreddit, origin, titles / sum(titles) OVER (PARTITION BY subreddit) AS chance
    FROM reposts
), walks AS (
    SELECT DISTINCT unnest([subreddit, origin]) AS subreddit, 1::DOUBLE AS visits, 0 AS step
    FROM reposts
    UNION ALL
    SELECT origin, sum(0.85 * chance * visits), step + 1
    FROM walks JOIN pointers USING (subreddit)
    WHERE step < 200
    GROUP BY origin, step
)
SELECT subreddit, sum(visits) / sum(sum(visits)) OVER () AS influence
FROM walks
GROUP BY subreddit
