WITH ranks AS (
    SELECT created_day, subreddit, count(*) AS post_count,
        rank() OVER (PARTITION BY created_day ORDER BY count(*) DESC)::INT AS rank_no
    FROM archives
    WHERE created_day IS NOT NULL AND subreddit IS NOT NULL
    GROUP BY created_day, subreddit
)
SELECT today.*, earlier.rank_no AS previous_rank, earlier.rank_no - today.rank_no AS places_gained
FROM ranks AS today
LEFT JOIN ranks AS earlier
    ON earlier.subreddit = today.subreddit AND earlier.created_day = today.created_day - 1
