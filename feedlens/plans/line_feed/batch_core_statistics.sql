SELECT 'subreddit' AS grain, subreddit, count(*) AS post_count,
    row_number() OVER (ORDER BY count(*) DESC, subreddit NULLS LAST)::INT AS rank_no,
    NULL::INT AS max_score
FROM core_archive
GROUP BY subreddit
UNION ALL
SELECT 'all', NULL, count(*), NULL, max(score) FROM core_archive
