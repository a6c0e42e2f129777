SELECT post_id, count(*) AS sightings,
    count(DISTINCT [title]) > 1 AS title_differs,
    count(DISTINCT [subreddit]) > 1 AS subreddit_differs,
    count(DISTINCT [created_utc]) > 1 AS created_utc_differs
FROM listings
GROUP BY post_id
HAVING title_differs OR subreddit_differs OR created_utc_differs
