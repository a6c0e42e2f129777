"""Queries on the JSON line feed: window statistics, delivery, bundles and live leaderboards."""

from feedlens.plans.line_feed.activity import (
    stream_activity_bursts,
    stream_top_posts,
    stream_volume_spikes,
)
from feedlens.plans.line_feed.bundles import (
    stream_window_bundle_pages,
    stream_window_bundles,
    unpack_window_bundles,
)
from feedlens.plans.line_feed.delivery import (
    lines_stream_then_batch,
    stream_fanout_core_posts,
)
from feedlens.plans.line_feed.lateness import stream_late_lines

__all__ = [
    "lines_stream_then_batch",
    "stream_activity_bursts",
    "stream_fanout_core_posts",
    "stream_late_lines",
    "stream_top_posts",
    "stream_volume_spikes",
    "stream_window_bundle_pages",
    "stream_window_bundles",
    "unpack_window_bundles",
]
