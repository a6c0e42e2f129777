"""Data quality checks for polls, messages, archives and delivery between these stages."""

from feedlens.plans.quality.archives import (
    archive_field_profile,
    average_score_without_repeats,
    ingest_delay_by_subreddit,
)
from feedlens.plans.quality.delivery import (
    archive_coverage_by_hour,
    stream_match_sightings_to_messages,
    unpublished_posts,
)
from feedlens.plans.quality.messages import (
    lateness_allowance_losses,
    message_field_usage,
    routing_audit,
    topic_offset_gaps,
    topic_silences,
    validate_messages,
)
from feedlens.plans.quality.polling import (
    conflicting_sightings,
    poll_yield_by_iteration,
    polling_pause_by_subreddit,
)

__all__ = [
    "archive_coverage_by_hour",
    "archive_field_profile",
    "average_score_without_repeats",
    "conflicting_sightings",
    "ingest_delay_by_subreddit",
    "lateness_allowance_losses",
    "message_field_usage",
    "poll_yield_by_iteration",
    "polling_pause_by_subreddit",
    "routing_audit",
    "stream_match_sightings_to_messages",
    "topic_offset_gaps",
    "topic_silences",
    "unpublished_posts",
    "validate_messages",
]
