"""Alerts for incoming posts that score unusually high for their subreddit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlens.operators.percentiles import build_cumulative_histogram, percentile
from feedlens.operators.posts import parse_posts
from feedlens.schemas import MESSAGE_POSITION_FIELDS
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.streaming.runner import Batch, StreamingQueryGroup
from feedlens.workspace import Workspace


def compute_alert_thresholds(
    posts: DataFrame, percent: int = 99, min_scores: int = 20
) -> DataFrame:
    """Compute the exact score percentile per non-null subreddit with `min_scores` or more scores."""
    with_subreddit = posts.filter(col("subreddit").isNotNull())
    return (
        build_cumulative_histogram(with_subreddit, ["subreddit"], "score")
        .filter(col("total") >= min_scores)
        .groupBy("subreddit")
        .agg(percentile("score", percent).alias("threshold"))
    )


def raise_alerts(
    streams: StreamingQueryGroup,
    messages: DataFrame,
    thresholds: DataFrame,
    alerts: Table,
) -> None:
    """Append to `alerts` every message whose score is above its subreddit's threshold."""

    def filter_above_threshold(posts: DataFrame) -> DataFrame:
        high_scoring = posts.join(thresholds, "subreddit").filter("score > threshold")
        return high_scoring.select(*posts.columns, "threshold")

    def append_alerts(posts: DataFrame, batch: Batch) -> None:
        # Join per batch so Spark can split a skewed subreddit if thresholds are too big to broadcast.
        alerts.append(filter_above_threshold(posts), batch.label)

    incoming = parse_posts(
        messages.select(*MESSAGE_POSITION_FIELDS, "value"), "text", "subreddit", "score"
    )
    alerts.create(filter_above_threshold(incoming).schema)
    streams.start("raise_alerts", incoming, append_alerts)


def stream_high_score_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on messages scoring above the 99th percentile of their subreddit's archived posts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    thresholds = workspace.table("thresholds")
    alerts = workspace.table("alerts")
    thresholds.append(compute_alert_thresholds(dataset.archives()), "from-archives")
    with workspace.streams() as streams:
        raise_alerts(
            streams, dataset.stream("topic_messages"), thresholds.read(), alerts
        )
    return alerts.read()
