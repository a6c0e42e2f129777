WITH typed AS (
    SELECT *,
        json_type(post, ['$.text', '$.subreddit', '$.timestamp']) AS text_types,
        text_types || json_type(post, ['$.score', '$.num_comments', '$.created_utc']) AS all_types
    FROM messages
)
SELECT topic, msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'not_utf8'
        WHEN post IS NULL THEN 'not_object'
        WHEN list_count(all_types) < 6 OR list_contains(all_types, 'NULL') THEN 'missing_field'
        WHEN list_distinct(text_types) <> ['VARCHAR']
            OR score IS NULL OR num_comments IS NULL OR created_utc IS NULL THEN 'wrong_type'
        WHEN created_at IS NULL OR try_cast(ingest_time AS TIMESTAMP) IS NULL
            OR NOT regexp_full_match(ingest_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?')
            THEN 'bad_time'
        ELSE 'ok' END AS status
FROM typed
