"""Batch reports on score trends, distribution and growth."""

from feedlens.plans.scores.distribution import (
    clipped_average_score,
    score_comment_correlation,
    score_distribution,
)
from feedlens.plans.scores.growth import (
    first_versus_latest_average,
    rising_posts,
    score_by_post_age,
    top_posts_per_day,
)
from feedlens.plans.scores.reports import (
    moving_average_score,
    posting_hour_profile,
    score_rollup,
    score_versus_logged_average,
    subreddit_rank_changes,
)

__all__ = [
    "clipped_average_score",
    "first_versus_latest_average",
    "moving_average_score",
    "posting_hour_profile",
    "rising_posts",
    "score_by_post_age",
    "score_comment_correlation",
    "score_distribution",
    "score_rollup",
    "score_versus_logged_average",
    "subreddit_rank_changes",
    "top_posts_per_day",
]
