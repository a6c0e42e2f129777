"""Consumer lag metrics derived from committed offsets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from feedlens.functions.times import (
    HOUR,
    period_index,
    period_start,
    seconds_between,
    utc_day,
)
from feedlens.operators.percentiles import with_cumulative_counts, percentile
from feedlens.operators.sequences import consecutive_pairs, running_max, running_sum
from feedlens.session import materialize
from feedlens.sources.dataset import Dataset

_PARTITION_KEY = ["topic", "msg_partition"]
_CONSUMER_PARTITION_KEY = ["consumer", *_PARTITION_KEY]

# Limit each task's sort to 2 ** 16 offsets of a topic partition.
_BLOCK_BITS = 16


def compute_partition_lags(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer's lag on every partition of the topics it has committed offsets for.

    Uses the latest commit by time, then id, even if an earlier commit has a higher offset. Pending
    messages are those at or after `committed_offset`, or all of them if the partition has no
    commit. `lag_minutes` is the time from the oldest pending message to the partition's latest
    message. Both lag metrics are 0 if nothing is pending.
    """
    commit = struct("committed_at", "commit_id", "committed_offset")
    latest_commits = (
        commits.groupBy(_CONSUMER_PARTITION_KEY)
        .agg(F.max(commit).alias("last"))
        .select(*_CONSUMER_PARTITION_KEY, "last.*")
    )
    end_offsets = (
        messages.unionByName(commits.select(_PARTITION_KEY), allowMissingColumns=True)
        .groupBy(_PARTITION_KEY)
        .agg(
            F.max("msg_offset").alias("last_offset"), F.max("msg_time").alias("newest")
        )
    )
    # Materialize so that Spark knows the size and can decide whether to broadcast it.
    progress = materialize(
        _distinct_subscriptions(commits)
        .join(end_offsets, "topic")
        .join(latest_commits, _CONSUMER_PARTITION_KEY, "left")
    )
    pending = (
        messages.join(progress, _PARTITION_KEY)
        .filter(coalesce(col("msg_offset") >= col("committed_offset"), lit(True)))
        .groupBy(_CONSUMER_PARTITION_KEY)
        .agg(count("*").alias("lag_messages"), F.min("msg_time").alias("oldest"))
    )
    lag_minutes = (unix_micros("newest") - unix_micros("oldest")) / 60e6
    return progress.join(pending, _CONSUMER_PARTITION_KEY, "left").select(
        *_CONSUMER_PARTITION_KEY,
        "committed_offset",
        "committed_at",
        "last_offset",
        zeroifnull("lag_messages").alias("lag_messages"),
        zeroifnull(lag_minutes).alias("lag_minutes"),
    )


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's lag per topic partition, in messages and minutes."""
    dataset = Dataset(spark, data_dir)
    return compute_partition_lags(
        dataset.read("consumer_offsets"), dataset.read("topic_messages")
    )


def compute_commit_times(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute `done_at`, the time each consumer first committed past each message in its topics.

    `done_at` is null for pending messages. Commits and messages are unioned and sorted by
    descending offset to avoid joining each message to every later commit.
    """
    consumer_messages = messages.join(
        materialize(_distinct_subscriptions(commits)), "topic"
    ).select(*_CONSUMER_PARTITION_KEY, "msg_time", (-col("msg_offset")).alias("depth"))
    # Negate the timestamps so that max selects the earliest commit.
    earliest_commits = commits.groupBy(
        *_CONSUMER_PARTITION_KEY, (1 - col("committed_offset")).alias("depth")
    ).agg(F.max(-unix_micros("committed_at")).alias("earliness"))
    timeline = consumer_messages.unionByName(earliest_commits, allowMissingColumns=True)
    block = shiftright("depth", _BLOCK_BITS)
    commit_times = running_max(
        timeline, _CONSUMER_PARTITION_KEY, "depth", block, "earliness", "done"
    )
    done_at = timestamp_micros(-col("done")).alias("done_at")
    return commit_times.filter(col("msg_time").isNotNull()).select(
        *_CONSUMER_PARTITION_KEY, "msg_time", done_at
    )


def compute_daily_latencies(commit_times: DataFrame) -> DataFrame:
    """Compute message counts and exact latency percentiles per consumer, topic and UTC day.

    `commit_times` is the output of `compute_commit_times`. Latencies are in whole seconds, clamped
    to 0 where consumer clock skew would make them negative.
    """
    keys = ["consumer", "topic", "msg_day"]
    latency = seconds_between("msg_time", "done_at")
    latencies = commit_times.withColumns(
        {
            "msg_day": utc_day("msg_time"),
            "seconds": when(latency < 0, 0).otherwise(latency),
        }
    )
    # Pending messages fall into a single null histogram bin with a frequency of 0.
    histogram = latencies.groupBy(*keys, "seconds").agg(
        count("seconds").alias("copies"), count("*").alias("messages")
    )
    return (
        with_cumulative_counts(histogram, keys, "seconds")
        .groupBy(keys)
        .agg(
            F.sum("copies").alias("done_count"),
            (F.sum("messages") - F.sum("copies")).alias("waiting_count"),
            percentile("seconds", 50).alias("median_seconds"),
            percentile("seconds", 95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def consumer_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return send-to-commit latency statistics per consumer, topic and day."""
    dataset = Dataset(spark, data_dir)
    commits = dataset.read("consumer_offsets")
    messages = dataset.read("topic_messages")
    return compute_daily_latencies(compute_commit_times(commits, messages))


def compute_hourly_backlogs(commit_times: DataFrame) -> DataFrame:
    """Count sent, committed and pending messages per consumer, topic and hour with activity.

    `commit_times` is the output of `compute_commit_times`. A message never counts as committed
    before the hour in which it was sent.
    """
    done_at = when(col("done_at").isNotNull(), greatest("msg_time", "done_at"))
    events = commit_times.select(
        "*", posexplode(array("msg_time", done_at)).alias("is_done", "at")
    )
    sent_count = count_if(col("is_done") == 0)
    done_count = count_if(col("is_done") == 1)
    cumulative_window = Window.partitionBy("consumer", "topic").orderBy("hour_start")
    return (
        events.dropna(subset="at")
        .withColumn("hour_start", period_start("at", HOUR))
        .groupBy("consumer", "topic", "hour_start")
        .agg(
            sent_count.alias("sent_count"),
            done_count.alias("done_count"),
            F.sum(sent_count - done_count).over(cumulative_window).alias("backlog"),
        )
    )


def consumer_backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly backlog per consumer and topic."""
    dataset = Dataset(spark, data_dir)
    commits = dataset.read("consumer_offsets")
    messages = dataset.read("topic_messages")
    return compute_hourly_backlogs(compute_commit_times(commits, messages))


def find_offset_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find commits with a lower offset than the previous commit, ordered by time, then id.

    `reread_messages` counts the messages between the two offsets, as the difference of two running
    counts. These messages may be duplicated in an archive.
    """
    ordered = commits.withColumn("order", struct("committed_at", "commit_id"))
    commit_pairs = consecutive_pairs(
        ordered, _CONSUMER_PARTITION_KEY, "order", period_index("committed_at", HOUR)
    ).select(
        *_CONSUMER_PARTITION_KEY,
        "after.commit_id",
        "after.committed_at",
        col("before.committed_offset").alias("from_offset"),
        col("after.committed_offset").alias("to_offset"),
    )
    rewinds = materialize(commit_pairs.filter("to_offset < from_offset"))
    rewind_bounds = rewinds.select(
        "*", explode(array("from_offset", "to_offset")).alias("end")
    )
    message_offsets = messages.selectExpr(
        *_PARTITION_KEY, "msg_offset + 1 AS end", "1 AS messages"
    )
    timeline = rewind_bounds.withColumn("messages", lit(0)).unionByName(
        message_offsets, allowMissingColumns=True
    )
    running_counts = running_sum(
        timeline, _PARTITION_KEY, "end", shiftright("end", _BLOCK_BITS), "messages"
    )
    reread_count = (F.max("running") - F.min("running")).alias("reread_messages")
    return (
        running_counts.filter("messages = 0").groupBy(rewinds.columns).agg(reread_count)
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer offset rewinds and the number of messages reread after each."""
    dataset = Dataset(spark, data_dir)
    return find_offset_rewinds(
        dataset.read("consumer_offsets"), dataset.read("topic_messages")
    )


def _distinct_subscriptions(commits: DataFrame) -> DataFrame:
    return commits.select("consumer", "topic").distinct()
