WITH thresholds AS (
    SELECT subreddit, list(score ORDER BY score)[(99 * count(*) + 99) // 100] AS threshold
    FROM archives
    WHERE score IS NOT NULL
    GROUP BY subreddit
    HAVING count(*) >= 20
)
SELECT topic, msg_partition, msg_offset, text, subreddit, score, threshold
FROM messages JOIN thresholds USING (subreddit)
WHERE score > threshold
