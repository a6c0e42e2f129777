"""Windowed score statistics for topic messages, by message time and by post creation time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from feedlens.functions.times import (
    HALF_HOUR,
    created_at,
    has_creation_time,
    period_start,
    add_duration,
)
from feedlens.operators.posts import parse_posts
from feedlens.schemas import MESSAGE_POSITION_FIELDS
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.streaming.runner import StreamingQueryGroup
from feedlens.streaming.windows import TimeWindows
from feedlens.workspace import Workspace

LAST_HALF_HOUR = TimeWindows("msg_time", HALF_HOUR, slide=timedelta(minutes=10))


def write_sliding_averages(
    streams: StreamingQueryGroup,
    messages: DataFrame,
    table: Table,
    windows: TimeWindows = LAST_HALF_HOUR,
) -> None:
    """Write the post count and average score per window and subreddit in update mode."""
    averages = windows.aggregate(
        parse_posts(messages, "subreddit", "score"),
        [count("*").alias("post_count"), avg("score").alias("average_score")],
        ["subreddit"],
    )
    streams.write("keep_sliding_averages", averages, table, "update")


def stream_sliding_average(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each subreddit's average score over 30-minute windows sliding every 10 minutes."""
    work = Workspace(spark, work_dir)
    table = work.table("sliding_averages")
    with work.streams() as streams:
        write_sliding_averages(
            streams, Dataset(spark, data_dir).stream("topic_messages"), table
        )
    return table.newest("window_start", "subreddit")


def write_creation_window_stats(
    streams: StreamingQueryGroup,
    messages: DataFrame,
    statistics: Table,
    late_posts: Table,
    window_size: timedelta = HALF_HOUR,
    allowed_lateness: timedelta = HALF_HOUR,
) -> None:
    """Write statistics per creation-time window and route late posts to `late_posts`.

    A post is late if its `msg_time` is more than `allowed_lateness` after its window ends. A
    watermark would make lateness depend on micro-batch boundaries and silently drop late posts.
    """

    def parse_with_late_flag(*fields: str) -> DataFrame:
        posts = parse_posts(
            messages.select(*MESSAGE_POSITION_FIELDS, "msg_time", "value"), *fields
        )
        deadline = add_duration(
            period_start("created_at", window_size), window_size + allowed_lateness
        )
        timestamped_posts = posts.filter(has_creation_time()).withColumn(
            "created_at", created_at()
        )
        return timestamped_posts.withColumn("is_late", col("msg_time") > deadline)

    on_time_score = when(~col("is_late"), col("score"))
    window_stats = TimeWindows("created_at", window_size).aggregate(
        parse_with_late_flag("score", "created_utc"),
        [
            count_if(~col("is_late")).alias("post_count"),
            count_if("is_late").alias("late_count"),
            avg(on_time_score).alias("average_score"),
            F.max(on_time_score).alias("max_score"),
        ],
    )
    streams.write("creation_windows", window_stats, statistics, "update")
    streams.write(
        "late_posts",
        parse_with_late_flag().filter("is_late").drop("is_late"),
        late_posts,
    )


def stream_creation_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return statistics per 30-minute creation window; count and store late posts separately."""
    work = Workspace(spark, work_dir)
    statistics = work.table("creation_windows")
    with work.streams() as streams:
        messages = Dataset(spark, data_dir).stream("topic_messages")
        write_creation_window_stats(
            streams, messages, statistics, work.table("late_posts")
        )
    return statistics.newest("window_start")
