SELECT archive_no,
    unnest(['text', 'subreddit', 'score', 'num_comments', 'created_utc', 'ingest_time']) AS column_name,
    count(archive_rows.archive_no) AS row_count,
    row_count - unnest([count(text), count(subreddit), count(score),
        count(num_comments), count(created_utc), count(ingest_time)]) AS null_count,
    count(archive_rows.archive_no) FILTER (coalesce(text, subreddit, ingest_time) IS NULL
        AND coalesce(score, num_comments, created_utc) IS NULL) AS blank_row_count,
    unnest([count(DISTINCT text), count(DISTINCT subreddit), count(DISTINCT score),
        count(DISTINCT num_comments), count(DISTINCT created_utc), count(DISTINCT ingest_time)
    ]) AS distinct_count
FROM (VALUES (1), (2), (3)) AS numbers (archive_no)
LEFT JOIN archive_rows USING (archive_no)
GROUP BY archive_no
