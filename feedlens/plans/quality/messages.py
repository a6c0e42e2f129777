"""Data quality checks on topics: invalid messages, misrouting, gaps, outages and late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from feedlens.functions.json_posts import field_names, wire_name
from feedlens.functions.times import (
    HALF_HOUR,
    epoch_seconds,
    period_index,
    seconds_between,
    add_duration,
)
from feedlens.operators.posts import check_messages, parse_posts
from feedlens.operators.sequences import (
    consecutive_pairs,
    consecutive_pairs_across_blocks,
    running_max,
)
from feedlens.schemas import MESSAGE_POSITION_FIELDS, POST_FIELDS
from feedlens.session import materialize
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.streaming.runner import Batch, StreamingQueryGroup, fan_out
from feedlens.workspace import Workspace

_PARTITION_KEY = ["topic", "msg_partition"]


def validate_and_route_messages(
    streams: StreamingQueryGroup,
    messages: DataFrame,
    valid_posts: Table,
    quarantine: Table,
) -> None:
    """Append valid posts to `valid_posts` and all other messages, unmodified, to `quarantine`.

    A quarantined message's `status` is its first validation error: 'empty', 'not_utf8',
    'not_object', 'missing_field', 'wrong_type' or 'bad_time'. Unknown fields and unusual values
    do not fail validation.
    """

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter("status = 'ok'").select(
            *MESSAGE_POSITION_FIELDS, "msg_time", *POST_FIELDS
        )

    def select_invalid(df: DataFrame) -> DataFrame:
        return df.filter("status != 'ok'").select(
            *MESSAGE_POSITION_FIELDS, "msg_time", "value", "status"
        )

    def write_valid(batch_df: DataFrame, batch: Batch) -> None:
        valid_posts.append(select_valid(batch_df), batch.label)

    def write_invalid(batch_df: DataFrame, batch: Batch) -> None:
        quarantine.append(select_invalid(batch_df), batch.label)

    stream = check_messages(
        messages.select(*MESSAGE_POSITION_FIELDS, "msg_time", "value")
    )
    stream = stream.withColumn("value", when(col("status") != "ok", col("value")))
    valid_posts.create(select_valid(stream).schema)
    quarantine.create(select_invalid(stream).schema)
    streams.start("sort_out_messages", stream, fan_out(write_valid, write_invalid))


def validate_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store valid messages, quarantine the rest, and return every message's status."""
    workspace = Workspace(spark, work_dir)
    valid_posts = workspace.table("sound_posts")
    quarantine = workspace.table("quarantine")
    with workspace.streams() as streams:
        messages = Dataset(spark, data_dir).stream("topic_messages")
        validate_and_route_messages(streams, messages, valid_posts, quarantine)
    valid_statuses = valid_posts.read().select(
        *MESSAGE_POSITION_FIELDS, lit("ok").alias("status")
    )
    return valid_statuses.unionByName(
        quarantine.read().select(*MESSAGE_POSITION_FIELDS, "status")
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last message time per topic and top-level JSON field.

    Parsing ignores fields where `is_known` is false, so a renamed field would otherwise go
    unnoticed.
    """
    known_fields = [wire_name(field) for field in POST_FIELDS]
    return (
        messages.select(
            "topic", "msg_time", explode(field_names(col("value"))).alias("field")
        )
        .groupBy("topic", "field")
        .agg(
            col("field").isin(known_fields).alias("is_known"),
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_msg_time"),
            F.max("msg_time").alias("last_msg_time"),
        )
    )


def message_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields producers send to each topic, to detect new or misspelt fields."""
    return profile_json_fields(
        Dataset(spark, data_dir).read_for_parsing("topic_messages")
    )


def find_misrouted_messages(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Count misrouted messages per topic and subreddit, labelled 'wrong_topic' or 'no_route'."""
    expected_topics = routes.select("subreddit", col("topic").alias("expected_topic"))
    problem = when(col("expected_topic").isNull(), "no_route").otherwise("wrong_topic")
    return (
        parse_posts(messages, "subreddit")
        .filter(col("subreddit").isNotNull())
        .groupBy("topic", "subreddit")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_msg_time"),
            F.max("msg_time").alias("last_msg_time"),
        )
        .join(expected_topics, "subreddit", "left")
        .filter(~col("topic").eqNullSafe(col("expected_topic")))
        .select(
            "topic",
            "subreddit",
            "expected_topic",
            problem.alias("problem"),
            "message_count",
            "first_msg_time",
            "last_msg_time",
        )
    )


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posts that were sent to the wrong topic or whose subreddit has no route."""
    dataset = Dataset(spark, data_dir)
    return find_misrouted_messages(
        dataset.read_for_parsing("topic_messages"), dataset.read("routes")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the message times before and after each."""
    offsets = messages.select(*MESSAGE_POSITION_FIELDS, "msg_time")
    return (
        consecutive_pairs(offsets, _PARTITION_KEY, "msg_offset", _offset_bucket())
        .selectExpr(
            *_PARTITION_KEY,
            "before.msg_offset + 1 AS first_missing",
            "after.msg_offset - 1 AS last_missing",
            "after.msg_offset - before.msg_offset - 1 AS missing_count",
            "before.msg_time AS time_before",
            "after.msg_time AS time_after",
        )
        .filter("missing_count > 0")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in each topic partition, which may indicate message loss."""
    return find_offset_gaps(Dataset(spark, data_dir).read("topic_messages"))


def find_idle_periods(
    messages: DataFrame, idle_threshold: timedelta = HALF_HOUR
) -> DataFrame:
    """Find gaps longer than `idle_threshold` between consecutive messages in a topic.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last message
    of each bucket are needed.
    """
    message_times = messages.select("topic", "msg_time")
    return (
        consecutive_pairs_across_blocks(
            message_times,
            ["topic"],
            "msg_time",
            period_index("msg_time", idle_threshold),
        )
        .selectExpr(
            "topic", "before.msg_time AS silent_from", "after.msg_time AS silent_until"
        )
        .filter(col("silent_until") > add_duration("silent_from", idle_threshold))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
    )


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's outages, defined as more than 30 minutes without a message."""
    return find_idle_periods(Dataset(spark, data_dir).read("topic_messages"))


def compute_late_post_rates(
    messages: DataFrame, watermark_delay_minutes: Sequence[int] = (1, 5, 30, 120, 1440)
) -> DataFrame:
    """Compute the share of late posts per topic and watermark delay, based on creation time.

    A post is late if its creation time trails that of an earlier post in its partition by more
    than the delay. Creation times after the message time are ignored, as they would advance the
    watermark and make all other posts late.
    """
    has_valid_time = (col("created_utc") > 0) & (
        col("created_utc") <= epoch_seconds("msg_time")
    )
    posts = parse_posts(messages, "created_utc").filter(has_valid_time)
    event_times = materialize(posts.select(*MESSAGE_POSITION_FIELDS, "created_utc"))
    with_running_max = running_max(
        event_times,
        _PARTITION_KEY,
        "msg_offset",
        _offset_bucket(),
        "created_utc",
        "newest",
    )
    lag_seconds = col("newest") - col("created_utc")
    lateness_stats = [
        struct(
            lit(minutes).alias("allowance_minutes"),
            count("*").alias("post_count"),
            count_if(lag_seconds > minutes * 60).alias("late_count"),
        )
        for minutes in watermark_delay_minutes
    ]
    return (
        with_running_max.groupBy("topic")
        .agg(array(*lateness_stats).alias("losses"))
        .select("topic", inline("losses"))
        .withColumn("late_share", col("late_count") / col("post_count"))
    )


def lateness_allowance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many posts per topic would be late under each of five watermark delays."""
    return compute_late_post_rates(
        Dataset(spark, data_dir).read_for_parsing("topic_messages")
    )


def _offset_bucket() -> Column:
    """Bucket by offset. Offsets are unique per partition, so a bucket has at most 2 ** 16 rows."""
    return shiftright("msg_offset", 16)
