"""Fan out the line feed to a topic and a table, and reconcile the stream against that table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedlens.operators.posts import encode_posts, parse_core_posts
from feedlens.operators.sets import full_outer_join, union_all
from feedlens.plans.line_feed.statistics import (
    ARRIVAL_WINDOWS,
    count_and_max,
    keep_window_statistics,
    merged_count_and_max,
)
from feedlens.schemas import CORE_FIELDS, CORE_POST
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.sources.topics import Topics
from feedlens.streaming.runner import Batch, StreamingQueryGroup, fan_out
from feedlens.streaming.windows import TimeWindows
from feedlens.workspace import Workspace

CORE_TOPIC = "core_posts"


def deliver_core_posts(
    streams: StreamingQueryGroup,
    lines: DataFrame,
    topics: Topics,
    topic: str,
    table: Table,
) -> None:
    """Publish each parsed post to a topic and append it to a table.

    Both writes use the batch label as an idempotency key, so if the job stops between them, only
    the missing write is applied on restart.
    """

    def publish_to_topic(posts: DataFrame, batch: Batch) -> None:
        messages = encode_posts(posts.withColumn("topic", lit(topic)), CORE_FIELDS)
        topics.publish(messages, batch.label)

    def append_to_table(posts: DataFrame, batch: Batch) -> None:
        table.append(posts, batch.label)

    table.create(CORE_POST)
    posts = parse_core_posts(lines.select("value"))
    streams.start(
        "deliver_core_posts", posts, fan_out(publish_to_topic, append_to_table)
    )


def stream_fanout_core_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deliver the line feed to a topic and a table, and return their rows labeled by `sink`."""
    work = Workspace(spark, work_dir)
    topics = work.topics()
    table = work.table("core_posts")
    with work.streams() as streams:
        lines = Dataset(spark, data_dir).stream("socket_lines")
        deliver_core_posts(streams, lines, topics, CORE_TOPIC, table)
    sinks = {"topic": parse_core_posts(topics.read(CORE_TOPIC)), "table": table.read()}
    return union_all(
        posts.select(lit(name).alias("sink"), *CORE_FIELDS)
        for name, posts in sinks.items()
    )


def run_line_feed(
    work: Workspace,
    lines: DataFrame,
    topics: Topics,
    table: Table,
    topic: str = CORE_TOPIC,
    windows: TimeWindows = ARRIVAL_WINDOWS,
    duration: timedelta | None = None,
) -> DataFrame:
    """Run the window statistics and delivery streams, then reconcile against the table in batch.

    The streams run for `duration`, or until all available data is processed. The result compares
    streaming and batch counts and maximum scores per subreddit (grain 'subreddit') and overall
    (grain 'all').
    """
    statistics = work.table("window_statistics")
    with work.streams(duration) as streams:
        keep_window_statistics(streams, lines, statistics, windows)
        deliver_core_posts(streams, lines, topics, topic, table)

    window_stats = statistics.newest("window_start", "subreddit")
    subreddit_stats = window_stats.groupBy("subreddit").agg(*merged_count_and_max())
    stream_stats = _add_overall_rollup(subreddit_stats, "stream")
    batch_stats = _add_overall_rollup(
        table.read().groupBy("subreddit").agg(*count_and_max()), "batch"
    )
    return full_outer_join(
        stream_stats, batch_stats, ["grain", "subreddit"]
    ).selectExpr(
        "grain",
        "subreddit",
        "stream_count",
        "batch_count",
        "stream_max_score",
        "batch_max_score",
        "stream_count <=> batch_count AND stream_max_score <=> batch_max_score AS matches",
    )


def lines_stream_then_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the line feed job end to end and compare its streaming and batch statistics."""
    work = Workspace(spark, work_dir)
    lines = Dataset(spark, data_dir).stream("socket_lines")
    return run_line_feed(work, lines, work.topics(), work.table("core_posts"))


def _add_overall_rollup(subreddit_stats: DataFrame, mode: str) -> DataFrame:
    overall_stats = subreddit_stats.agg(
        lit("all").alias("grain"), *merged_count_and_max()
    )
    return (
        subreddit_stats.withColumn("grain", lit("subreddit"))
        .unionByName(overall_stats, allowMissingColumns=True)
        .withColumnsRenamed(
            {"post_count": f"{mode}_count", "max_score": f"{mode}_max_score"}
        )
    )
