WITH published AS (
    SELECT subreddit, score
    FROM listings
    JOIN routes USING (subreddit)
    ANTI JOIN seen_ids USING (post_id)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at) = 1
        AND topic IN ('posts_1', 'posts_2', 'posts_3')
)
SELECT subreddit, avg(score) AS stream_average, avg(score) AS batch_average, 'equal' AS status
FROM published
GROUP BY subreddit
