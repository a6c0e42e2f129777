"""Reconciliation of streaming averages with those recomputed in batch."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from feedlens.operators.sets import full_outer_join, union_all
from feedlens.plans.consumer.archiving import archive_topics, seed_archive
from feedlens.plans.consumer.averages import (
    average_scores,
    log_readings,
    log_running_averages,
)
from feedlens.session import run_concurrently
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.sources.topics import filter_topics
from feedlens.workspace import Workspace

_TOLERANCE = 1e-9


def run_consumer(
    workspace: Workspace,
    messages: DataFrame,
    archives: Mapping[str, Table],
    log: Table,
    duration: timedelta | None = None,
) -> DataFrame:
    """Archive topics and log running averages; then stop and recompute the averages in batch.

    The streams run for `duration`, or until all available data is processed. The result has three
    means per subreddit: `stream_average` from the log's last snapshot, `run_average` over the
    archived rows that came from the topics, and `batch_average` over all archived rows. `status`
    compares the first with the last: 'equal', 'differs', or 'batch_only' if nothing was streamed.
    """
    subscribed = filter_topics(messages, list(archives))
    with workspace.streams(duration) as streams:
        archive_topics(streams, subscribed, archives)
        log_running_averages(streams, subscribed, log)

    stream_averages = log.last_commit().select(
        "subreddit", col("average_score").alias("stream_average")
    )
    batch_averages = average_scores(
        union_all(table.read() for table in archives.values()),
        avg(when(col("msg_offset").isNotNull(), col("score"))).alias("run_average"),
    ).withColumnRenamed("average_score", "batch_average")
    status = when(col("in_left"), _comparison_status("stream_average", "batch_average"))
    return (
        full_outer_join(stream_averages, batch_averages, ["subreddit"])
        .withColumn("status", status.otherwise("batch_only"))
        .drop("in_left", "in_right")
    )


def consume_and_compare_averages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the consumer on copies of the archives, and compare streaming and batch averages."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    sources = dataset.archive_by_topic()
    archives = {topic: workspace.table(f"archive_{topic}") for topic in sources}
    run_concurrently(
        spark, lambda topic: seed_archive(archives[topic], sources[topic]), sources
    )
    return run_consumer(
        workspace,
        dataset.stream("topic_messages"),
        archives,
        workspace.table("score_log"),
    )


def reconcile_log(log: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare all rows of the log's latest snapshot with the averages of `posts`.

    `status` is 'log_only' or 'archive_only' for an unmatched subreddit, else 'equal' or 'differs'.
    """
    latest_snapshot = log.filter(
        col("snapshot_time") == log.agg(F.max("snapshot_time")).scalar()
    )
    logged = log_readings(latest_snapshot).select(
        "subreddit", col("average_score").alias("logged_average")
    )
    recomputed = average_scores(posts).withColumnRenamed(
        "average_score", "batch_average"
    )
    status = (
        when(~col("in_right"), "log_only")
        .when(~col("in_left"), "archive_only")
        .otherwise(_comparison_status("logged_average", "batch_average"))
    )
    joined = full_outer_join(logged, recomputed, ["subreddit"])
    return joined.withColumn("status", status).drop("in_left", "in_right")


def reconcile_log_with_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored log's latest snapshot with the archives."""
    dataset = Dataset(spark, data_dir)
    return reconcile_log(dataset.read("score_log"), dataset.archives())


def _comparison_status(left: str, right: str) -> Column:
    is_close = F.abs(col(left) - col(right)) <= _TOLERANCE
    return when(col(left).eqNullSafe(col(right)) | is_close, "equal").otherwise(
        "differs"
    )
