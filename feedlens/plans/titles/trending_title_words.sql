WITH uses AS (
    SELECT created_day, unnest(list_distinct(regexp_extract_all(lower(text), '[\pL\p{Nd}]+'))) AS word
    FROM (SELECT DISTINCT text, subreddit, created_utc, created_day FROM archives)
    WHERE created_day IS NOT NULL
), counts AS (
    SELECT created_day, word, count(*) AS post_count FROM uses GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(earlier.post_count, 0) AS previous_count,
        (today.post_count + 1) / (previous_count + 1) AS growth
    FROM counts AS today
    LEFT JOIN counts AS earlier
        ON earlier.word = today.word AND earlier.created_day = today.created_day - 1
)
SELECT created_day,
    row_number() OVER (
        PARTITION BY created_day ORDER BY growth DESC, post_count DESC, word)::INT AS rank_no,
    word, post_count, previous_count, growth
FROM compared
WHERE post_count >= 3 AND growth > 1
QUALIFY rank_no <= 20
