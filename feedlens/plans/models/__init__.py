"""Machine learning models for titles, scores and posting activity."""

from feedlens.plans.models.classifier import classify_subreddit_from_title
from feedlens.plans.models.forecast import forecast_window_counts
from feedlens.plans.models.later_score import predict_later_score
from feedlens.plans.models.rhythms import cluster_subreddits_by_hours
from feedlens.plans.models.themes import discover_title_themes

__all__ = [
    "classify_subreddit_from_title",
    "cluster_subreddits_by_hours",
    "discover_title_themes",
    "forecast_window_counts",
    "predict_later_score",
]
