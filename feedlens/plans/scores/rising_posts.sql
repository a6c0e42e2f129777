WITH rises AS (
    SELECT post_id, first(subreddit ORDER BY fetched_at) AS subreddit,
        arg_max(score, fetched_at)::BIGINT - arg_min(score, fetched_at) AS score_gain,
        (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) // 1000000 AS observed_seconds
    FROM listings
    WHERE score IS NOT NULL
    GROUP BY post_id
    HAVING score_gain > 0 AND observed_seconds >= 60
), rated AS (
    SELECT *, 3600 * score_gain // observed_seconds AS points_per_hour FROM rises
)
SELECT subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY points_per_hour DESC, post_id)::INT AS rank_no,
    post_id, score_gain, observed_seconds, points_per_hour
FROM rated
QUALIFY rank_no <= 10
