SELECT row_number() OVER (
        ORDER BY snapshot_time DESC, subreddit NULLS LAST, average_score DESC NULLS LAST
    )::INT AS rank_no,
    subreddit, average_score, snapshot_time
FROM score_log
QUALIFY rank_no <= 3
