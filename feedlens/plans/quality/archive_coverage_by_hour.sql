WITH stored AS (
    SELECT DISTINCT 'posts_' || archive_no AS topic, true AS found,
        to_json({text: text, subreddit: subreddit, score: score, num_comments: num_comments,
            created_utc: created_utc, ingest_time: ingest_time})::VARCHAR AS fields
    FROM archive_rows
), sent AS (
    SELECT topic, date_trunc('hour', msg_time) AS sent_hour,
        to_json({text: text, subreddit: subreddit, score: score, num_comments: num_comments,
            created_utc: created_utc, ingest_time: ingest_time})::VARCHAR AS fields
    FROM messages
    WHERE topic IN ('posts_1', 'posts_2', 'posts_3')
        AND (coalesce(text, subreddit, ingest_time) IS NOT NULL
            OR coalesce(score, num_comments, created_utc) IS NOT NULL)
)
SELECT topic, sent_hour, count(*) AS message_count, count(found) AS archived_count,
    archived_count / message_count AS archived_share
FROM sent LEFT JOIN stored USING (topic, fields)
GROUP BY topic, sent_hour
