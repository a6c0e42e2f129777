"""Topic consumers: archiving, running averages and reconciliation with batch results."""

from feedlens.plans.consumer.alerts import stream_high_score_alerts
from feedlens.plans.consumer.comparison import (
    consume_and_compare_averages,
    reconcile_log_with_archives,
)
from feedlens.plans.consumer.ledger import stream_batch_ledger
from feedlens.plans.consumer.progress import (
    consumer_backlog_by_hour,
    consumer_lag_by_partition,
    consumer_latency_by_day,
    consumer_rewinds,
)
from feedlens.plans.consumer.relay import relay_listings_to_averages
from feedlens.plans.consumer.timing import compare_stream_batch_times
from feedlens.plans.consumer.windows import (
    stream_creation_windows,
    stream_sliding_average,
)

__all__ = [
    "compare_stream_batch_times",
    "consume_and_compare_averages",
    "consumer_backlog_by_hour",
    "consumer_lag_by_partition",
    "consumer_latency_by_day",
    "consumer_rewinds",
    "reconcile_log_with_archives",
    "relay_listings_to_averages",
    "stream_batch_ledger",
    "stream_creation_windows",
    "stream_high_score_alerts",
    "stream_sliding_average",
]
