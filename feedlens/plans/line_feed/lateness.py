"""Windowed statistics with a custom watermark that routes late lines to a side table.

Spark's built-in watermark advances once per trigger and drops late rows silently, so its results
depend on micro-batch boundaries. This watermark advances with every line, in `line_id` order.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from feedlens.functions.times import HALF_HOUR, period_start, add_duration
from feedlens.operators.posts import parse_posts
from feedlens.operators.sequences import running_max, range_bucket_id
from feedlens.operators.temporal import time_bounds
from feedlens.plans.line_feed.statistics import count_and_max, merged_count_and_max
from feedlens.schemas import LINE
from feedlens.session import cached
from feedlens.sources.dataset import Dataset
from feedlens.sources.replay import Replay, stage_in_order
from feedlens.sources.tables import Table
from feedlens.streaming.runner import Batch, StreamingQueryGroup, fan_out
from feedlens.workspace import Workspace

_GROUP_KEY = ["window_start", "window_end", "subreddit"]
_BLOCKS_PER_CORE = 4


class LateLineTables(NamedTuple):
    """Tables for versioned on-time `statistics`, `late` lines and the per-batch watermark `clock`."""

    statistics: Table
    late: Table
    clock: Table


def flag_late_lines(
    lines: DataFrame,
    previous_max_time: Column,
    window_size: timedelta,
    allowed_lateness: timedelta,
) -> DataFrame:
    """Add window bounds and an `is_late` flag to each line.

    A line is late if an earlier line arrived at least `allowed_lateness` after its window ended.
    `previous_max_time` is the maximum arrival time seen before `lines`, or null.
    """
    num_buckets = _BLOCKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    bucket_id = range_bucket_id(lines, col("line_id"), num_buckets)
    windowed = _with_window_bounds(lines, window_size).withColumn("feed", lit(0))
    # The running max can include the current line: its own time always falls inside its window.
    with_max_time = running_max(
        windowed, ["feed"], "line_id", bucket_id, "received_at", "newest"
    )
    is_late = greatest("newest", previous_max_time) >= add_duration(
        "window_end", allowed_lateness
    )
    return with_max_time.withColumn("is_late", is_late).drop("feed", "newest")


def maintain_statistics_and_late_lines(
    streams: StreamingQueryGroup,
    lines: DataFrame,
    tables: LateLineTables,
    window_size: timedelta = HALF_HOUR,
    allowed_lateness: timedelta = HALF_HOUR,
) -> None:
    """Aggregate on-time lines per window and subreddit, and store late lines unchanged.

    Micro-batches must arrive in `line_id` order. Each trigger reads only the clock table and the
    statistics for open windows; closed windows are never read or updated again.
    """

    def merge_statistics(versions: DataFrame) -> DataFrame:
        return versions.groupBy(_GROUP_KEY).agg(*merged_count_and_max())

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        _, previous_max_time = time_bounds(tables.clock.last_commit(), "received_at")
        is_open = col("window_end") > add_duration(previous_max_time, -allowed_lateness)
        with cached(
            flag_late_lines(batch_df, previous_max_time, window_size, allowed_lateness)
        ) as flagged:
            tables.late.append(
                flagged.filter("is_late").select(LINE.names), batch.label
            )
            batch_stats = _aggregate_window_stats(flagged.filter("NOT is_late"))
            tables.statistics.upsert(
                batch_stats, _GROUP_KEY, merge_statistics, batch.label, is_open
            )
        # Commit the clock last so that a replayed batch sees the same watermark as the first attempt.
        max_time = greatest(F.max("received_at"), previous_max_time).alias(
            "received_at"
        )
        tables.clock.append(batch_df.agg(max_time), batch.label)

    tables.late.create(LINE)
    tables.clock.create(lines.select("received_at").schema)
    tables.statistics.create(
        _aggregate_window_stats(_with_window_bounds(lines, window_size)).schema
    )
    streams.start("keep_statistics_and_late_lines", lines, fan_out(process_batch))


def build_lateness_report(
    tables: LateLineTables, window_size: timedelta = HALF_HOUR
) -> DataFrame:
    """Return one 'counted' row per window and subreddit, and one 'late' row per late line."""
    on_time_stats = tables.statistics.newest(*_GROUP_KEY).withColumn(
        "kind", lit("counted")
    )
    late_lines = parse_posts(
        _with_window_bounds(tables.late.read(), window_size), "subreddit", "score"
    ).withColumns(
        {"kind": lit("late"), "post_count": lit(1), "max_score": col("score")}
    )
    report = on_time_stats.unionByName(late_lines, allowMissingColumns=True)
    return report.select("kind", *_GROUP_KEY, "line_id", "post_count", "max_score")


def stream_late_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay lines in order; return half-hour statistics and lines behind a 30-minute watermark."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    tables = LateLineTables(
        *map(workspace.table, ("window_statistics", "late_lines", "clock"))
    )
    replay = Replay(
        dataset,
        "socket_lines",
        stage_in_order(col("line_id")),
        workspace.path("replay"),
    )
    with workspace.streams() as streams:
        streams.feed(
            replay.deliveries(),
            lambda lines: maintain_statistics_and_late_lines(streams, lines, tables),
        )
    return build_lateness_report(tables)


def _with_window_bounds(lines: DataFrame, window_size: timedelta) -> DataFrame:
    start = period_start("received_at", window_size)
    return lines.withColumns(
        {"window_start": start, "window_end": add_duration(start, window_size)}
    )


def _aggregate_window_stats(lines: DataFrame) -> DataFrame:
    return (
        parse_posts(lines, "subreddit", "score")
        .groupBy(_GROUP_KEY)
        .agg(*count_and_max())
    )
