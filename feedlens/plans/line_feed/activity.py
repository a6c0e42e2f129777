"""Streaming activity metrics for the line feed: top posts, activity sessions and volume spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from feedlens.functions.times import DAY, HALF_HOUR, to_micros, add_duration, utc_day
from feedlens.operators.posts import parse_posts
from feedlens.operators.ranking import top_per_group
from feedlens.operators.temporal import time_bounds
from feedlens.plans.line_feed.bundles import parse_windowed_posts
from feedlens.plans.line_feed.statistics import (
    ARRIVAL_WINDOWS,
    count_and_max,
    merged_count_and_max,
)
from feedlens.schemas import CORE_FIELDS
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.streaming.runner import Batch, StreamingQueryGroup, fan_out
from feedlens.streaming.windows import TimeWindows
from feedlens.workspace import Workspace

_WINDOW_KEY = ["day", "window_start", "subreddit"]


def maintain_top_posts(
    streams: StreamingQueryGroup,
    lines: DataFrame,
    leaderboards: Table,
    limit: int = 3,
    window_size: timedelta = HALF_HOUR,
) -> None:
    """Maintain a leaderboard of each window's top posts by score, breaking ties by earliest arrival.

    Each micro-batch's top posts are merged into the stored leaderboard, which is the only state.
    """
    sort_cols = ["negated_score", "received_at", "line_id"]

    def merge_leaderboards(candidates: DataFrame) -> DataFrame:
        entries = sort_array(flatten(collect_list("board")))
        return candidates.groupBy("window_start").agg(
            F.slice(entries, 1, limit).alias("board")
        )

    def upsert_batch(posts: DataFrame, batch: Batch) -> None:
        top_posts = top_per_group(posts, ["window_start"], sort_cols, limit)
        leaderboard = array(struct(*sort_cols, *CORE_FIELDS)).alias("board")
        entries = top_posts.select("window_start", leaderboard)
        leaderboards.upsert(entries, ["window_start"], merge_leaderboards, batch.label)

    scored_posts = parse_windowed_posts(lines, window_size).filter(
        col("score").isNotNull()
    )
    streams.start(
        "keep_top_posts",
        scored_posts.withColumn("negated_score", -col("score").cast("long")),
        upsert_batch,
    )


def stream_top_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the line feed and return the three highest-scoring posts per 30-minute window."""
    work = Workspace(spark, work_dir)
    leaderboards = work.table("top_posts")
    with work.streams() as streams:
        maintain_top_posts(
            streams, Dataset(spark, data_dir).stream("socket_lines"), leaderboards
        )
    return (
        leaderboards.newest("window_start")
        .select("window_start", posexplode("board").alias("position", "entry"))
        .select("window_start", (col("position") + 1).alias("rank_no"), "entry.*")
        .drop("negated_score", "received_at")
    )


def maintain_activity_periods(
    streams: StreamingQueryGroup,
    lines: DataFrame,
    table: Table,
    session_gap: timedelta = HALF_HOUR,
) -> None:
    """Maintain each subreddit's first and last arrival time per tumbling window of `session_gap`.

    A subreddit's lines in one window always belong to the same session, so these aggregates are
    enough for `sessionize_activity`. Spark's session windows could only handle late lines by
    rewriting all sessions on every trigger.
    """
    posts = parse_posts(lines, "subreddit", "score").filter(
        col("subreddit").isNotNull()
    )
    arrival_bounds = [
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    ]
    windows = TimeWindows("received_at", session_gap)
    activity = windows.aggregate(
        posts, [*arrival_bounds, *count_and_max()], ["subreddit"]
    )
    streams.write("keep_activity", activity.drop("window_end"), table, "update")


def sessionize_activity(table: Table, session_gap: timedelta = HALF_HOUR) -> DataFrame:
    """Merge the windows written by `maintain_activity_periods` into sessions (bursts).

    A gap longer than `session_gap` starts a new session.
    """
    subreddit_window = Window.partitionBy("subreddit").orderBy("window_start")
    session_expiry = add_duration(lag("last_at").over(subreddit_window), session_gap)
    return (
        table.newest("window_start", "subreddit")
        .withColumn("opens_burst", col("first_at") > session_expiry)
        .withColumn("burst_no", count_if("opens_burst").over(subreddit_window))
        .groupBy("subreddit", "burst_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *merged_count_and_max(),
        )
        .drop("burst_no")
    )


def stream_activity_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each subreddit's activity sessions, split at gaps longer than 30 minutes."""
    work = Workspace(spark, work_dir)
    table = work.table("activity")
    with work.streams() as streams:
        maintain_activity_periods(
            streams, Dataset(spark, data_dir).stream("socket_lines"), table
        )
    return sessionize_activity(table)


def flag_volume_spikes(
    counts: DataFrame, min_posts: int = 5, factor: int = 6
) -> DataFrame:
    """Add `is_spike`: whether a 30-minute count exceeds `factor` times the prior 24-hour mean.

    A spike also requires at least `min_posts` posts. `counts` must have `window_start`, `subreddit`
    and `post_count`. The total for the prior 24 hours is added as `prior_count`.
    """
    lookback_window = _subreddit_window_spec().rangeBetween(-to_micros(DAY), -1)
    exceeds_threshold = (
        col("post_count") * (DAY // HALF_HOUR) > col("prior_count") * factor
    )
    with_baseline = counts.withColumn(
        "prior_count", zeroifnull(F.sum("post_count").over(lookback_window))
    )
    return with_baseline.withColumn(
        "is_spike", exceeds_threshold & (col("post_count") >= min_posts)
    )


def get_changed_spike_flags(
    changed_counts: DataFrame, counts: Table, flags: Table
) -> DataFrame:
    """Return the spike flags that `changed_counts` sets, updates or clears.

    A changed count affects its own window and the following 24 hours. Only the subreddits in
    `changed_counts` are evaluated, and only the changed days and adjacent days are read.
    """
    (changed_days,) = changed_counts.agg(collect_set("day")).first()

    def read_adjacent_days(table: Table, *day_offsets: int) -> DataFrame:
        days_to_read = sorted(
            {day + offset * DAY for day in changed_days for offset in day_offsets}
        )
        rows = table.newest(*_WINDOW_KEY).filter(col("day").isin(days_to_read))
        return rows.join(
            changed_counts.select("subreddit").distinct(), "subreddit", "left_semi"
        )

    marked_counts = read_adjacent_days(counts, -1, 0, 1).join(
        changed_counts.select(*_WINDOW_KEY, lit(True).alias("changed")),
        _WINDOW_KEY,
        "left",
    )
    is_affected = F.max("changed").over(
        _subreddit_window_spec().rangeBetween(-to_micros(DAY), 0)
    )
    new_flags = (
        flag_volume_spikes(marked_counts)
        .withColumn("touched", is_affected)
        .filter("touched")
    )
    spike_metrics = when(col("is_spike"), struct("post_count", "prior_count"))
    previous_flags = read_adjacent_days(flags, 0, 1).select(
        *_WINDOW_KEY, spike_metrics.alias("before")
    )
    comparison = new_flags.join(previous_flags, _WINDOW_KEY, "left")
    return comparison.filter(~spike_metrics.eqNullSafe(col("before"))).drop(
        "changed", "touched", "before"
    )


def maintain_volume_spikes(
    streams: StreamingQueryGroup, lines: DataFrame, counts: Table, flags: Table
) -> None:
    """Write 30-minute line counts per subreddit to `counts` and spike flag changes to `flags`.

    A late line can set or clear a flag. Partition both tables by `day`, and read the result
    with `read_current_spikes`.
    """

    def write_batch(changed_counts: DataFrame, batch: Batch) -> None:
        counts.append(changed_counts, batch.label)
        flags.append(
            get_changed_spike_flags(changed_counts, counts, flags), batch.label
        )

    window_counts = ARRIVAL_WINDOWS.aggregate(
        parse_posts(lines, "subreddit"), [count("*").alias("post_count")], ["subreddit"]
    ).select(
        utc_day("window_start").alias("day"), "window_start", "subreddit", "post_count"
    )
    counts.create(window_counts.schema)
    flags.create(flag_volume_spikes(counts.read()).schema)
    streams.start("keep_volume_spikes", window_counts, fan_out(write_batch), "update")


def read_current_spikes(counts: Table, flags: Table) -> DataFrame:
    """Return the current spikes, excluding the feed's first 24 hours, which lack a full baseline."""
    feed_start, _ = time_bounds(counts.read(), "window_start")
    is_valid_spike = col("is_spike") & (
        col("window_start") >= add_duration(feed_start, DAY)
    )
    return flags.newest(*_WINDOW_KEY).filter(is_valid_spike).drop("day", "is_spike")


def stream_volume_spikes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return 30-minute windows where a subreddit's volume far exceeds its prior 24-hour mean."""
    work = Workspace(spark, work_dir)
    counts = work.table("window_counts", "day")
    flags = work.table("volume_spikes", "day")
    with work.streams() as streams:
        maintain_volume_spikes(
            streams, Dataset(spark, data_dir).stream("socket_lines"), counts, flags
        )
    return read_current_spikes(counts, flags)


def _subreddit_window_spec() -> WindowSpec:
    return Window.partitionBy("subreddit").orderBy(unix_micros("window_start"))
