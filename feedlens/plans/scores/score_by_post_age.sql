WITH sightings AS (
    SELECT *, epoch_us(fetched_at) / 1e6 - created_utc AS age_seconds
    FROM listings
    WHERE score IS NOT NULL AND created_utc > 0
), banded AS (
    SELECT * FROM sightings
    ASOF JOIN (SELECT unnest([0, 5, 30, 120, 720, 1440, 4320]) AS age_from_minutes)
        ON age_seconds >= 60 * age_from_minutes
    QUALIFY row_number() OVER (
        PARTITION BY subreddit, age_from_minutes, post_id ORDER BY fetched_at DESC) = 1
)
SELECT subreddit, age_from_minutes, count(*) AS post_count,
    avg(score) AS average_score, avg(num_comments) AS average_comments
FROM banded
GROUP BY ALL
