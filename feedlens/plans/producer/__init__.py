"""Producer jobs: land polled listings, deduplicate posts and publish them to topics."""

from feedlens.plans.producer.listings import (
    land_and_scan_listings,
    newest_posts_per_subreddit,
)
from feedlens.plans.producer.publishing import (
    publish_polled_posts,
    replay_archives_to_topics,
    stream_publish_new_posts,
)
from feedlens.plans.producer.seen import (
    merge_seen_ids,
    stream_dedup_with_expiry,
    unseen_sightings,
)

__all__ = [
    "land_and_scan_listings",
    "merge_seen_ids",
    "newest_posts_per_subreddit",
    "publish_polled_posts",
    "replay_archives_to_topics",
    "stream_dedup_with_expiry",
    "stream_publish_new_posts",
    "unseen_sightings",
]
