WITH marked AS (
    SELECT iteration, poll_id, post_id,
        row_number() OVER (PARTITION BY run_id, post_id ORDER BY polled_at, poll_id) = 1 AS in_run,
        row_number() OVER (PARTITION BY post_id ORDER BY polled_at, poll_id) = 1 AS overall
    FROM polls LEFT JOIN listings USING (poll_id)
)
SELECT iteration, count(DISTINCT poll_id) AS poll_count, count(*) - count(post_id) AS empty_polls,
    count(post_id) AS sightings,
    count(post_id) FILTER (in_run) AS new_to_run, count(post_id) FILTER (overall) AS new_overall
FROM marked
GROUP BY iteration
