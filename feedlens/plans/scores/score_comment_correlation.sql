SELECT subreddit, count(*) AS pair_count,
    avg(score) AS average_score, avg(num_comments) AS average_comments,
    CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT num_comments) > 1
        THEN corr(num_comments, score) END AS correlation,
    CASE WHEN count(DISTINCT score) > 1 THEN regr_slope(num_comments, score) END AS comments_per_point
FROM (SELECT * FROM archive_rows UNION ALL BY NAME SELECT * FROM core_archive)
WHERE score IS NOT NULL AND num_comments >= 0
GROUP BY subreddit
