WITH sightings AS (
    SELECT DISTINCT post_id, fetched_at, score, num_comments FROM listings
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY post_id ORDER BY fetched_at)
        - row_number() OVER (PARTITION BY post_id, score, num_comments ORDER BY fetched_at) AS island
    FROM sightings
)
SELECT post_id, row_number() OVER versions::INT AS version_no, score, num_comments,
    min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER versions AS valid_to,
    count(*) AS sightings
FROM islands
GROUP BY post_id, score, num_comments, island
WINDOW versions AS (PARTITION BY post_id ORDER BY min(fetched_at))
