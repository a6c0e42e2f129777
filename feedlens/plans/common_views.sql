-- archives:  the three archives, with valid times parsed.
-- messages:  topic_messages with their JSON fields.
-- lines:     socket_lines with their JSON fields and half hour.
-- reposts:   how many titles each subreddit took from the one that had them first.
WITH
archive_rows AS (
    SELECT 1 AS archive_no, * FROM archive_1
    UNION ALL SELECT 2, * FROM archive_2
    UNION ALL SELECT 3, * FROM archive_3
),
archives AS (
    SELECT *,
        CASE WHEN created_utc > 0 AND created_utc < 4e9
            THEN make_timestamp(floor(created_utc)::BIGINT * 1000000) END AS created_at,
        created_at::DATE AS created_day,
        CASE WHEN regexp_full_match(ingest_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?')
            THEN try_cast(ingest_time AS TIMESTAMP) END AS ingested_at
    FROM archive_rows
),
message_objects AS (
    SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, value,
        try(decode(value)) AS payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS post
    FROM topic_messages
),
messages AS (
    SELECT *,
        post ->> 'text' AS text,
        post ->> 'subreddit' AS subreddit,
        CASE WHEN json_type(post, '$.score') LIKE '%BIGINT'
            THEN try_cast(post ->> 'score' AS INT) END AS score,
        CASE WHEN json_type(post, '$.num_comments') LIKE '%BIGINT'
            THEN try_cast(post ->> 'num_comments' AS INT) END AS num_comments,
        CASE WHEN json_type(post, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(post ->> 'created_utc' AS DOUBLE) END AS created_utc,
        post ->> 'timestamp' AS ingest_time,
        CASE WHEN created_utc > 0 AND created_utc < 4e9
            THEN make_timestamp(floor(created_utc)::BIGINT * 1000000) END AS created_at
    FROM message_objects
),
line_objects AS (
    SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at,
        CASE WHEN try(json_type(value)) = 'OBJECT' THEN value END AS post
    FROM socket_lines
),
lines AS (
    SELECT line_id, received_at,
        time_bucket(INTERVAL 30 MINUTE, received_at) AS window_start,
        window_start + INTERVAL 30 MINUTE AS window_end,
        post ->> 'text' AS text,
        post ->> 'subreddit' AS subreddit,
        CASE WHEN json_type(post, '$.score') LIKE '%BIGINT'
            THEN try_cast(post ->> 'score' AS INT) END AS score,
        CASE WHEN json_type(post, '$.num_comments') LIKE '%BIGINT'
            THEN try_cast(post ->> 'num_comments' AS INT) END AS num_comments
    FROM line_objects
),
titled AS (
    SELECT trim(regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g'), ' ') AS title_key,
        subreddit, created_utc, score,
        first(subreddit) OVER (PARTITION BY title_key ORDER BY created_utc, subreddit) AS origin
    FROM archives
    WHERE subreddit IS NOT NULL AND created_at IS NOT NULL AND title_key <> ''
),
reposts AS (
    SELECT subreddit, origin, count(DISTINCT title_key) AS titles
    FROM titled
    WHERE subreddit <> origin
    GROUP BY ALL
)
