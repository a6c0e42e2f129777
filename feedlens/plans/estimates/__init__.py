"""Approximate queries based on sketches and samples."""

from feedlens.plans.estimates.samples import sampled_average_score
from feedlens.plans.estimates.sketches import (
    approx_distinct_posts,
    approx_frequent_title_words,
    approx_score_quantiles,
    approx_seen_filter,
    stream_approx_active_subreddits,
)

__all__ = [
    "approx_distinct_posts",
    "approx_frequent_title_words",
    "approx_score_quantiles",
    "approx_seen_filter",
    "sampled_average_score",
    "stream_approx_active_subreddits",
]
