SELECT subreddit,
    date_trunc('hour', make_timestamp(floor(created_utc)::BIGINT * 1000000)) AS peak_hour,
    count(DISTINCT post_id) AS peak_posts, 36000 // peak_posts AS pause_seconds
FROM listings
WHERE subreddit IS NOT NULL AND created_utc > 0 AND created_utc < 4e9
GROUP BY subreddit, peak_hour
QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY peak_posts DESC, peak_hour DESC) = 1
