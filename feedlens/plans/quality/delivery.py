"""Completeness and latency checks on post delivery from poll to topic to archive."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from feedlens.functions.times import HALF_HOUR, HOUR, period_start, add_duration
from feedlens.operators.posts import content_digest, parse_posts, route_topics
from feedlens.operators.ranking import earliest_per_key
from feedlens.operators.sets import union_all
from feedlens.operators.skew import look_up
from feedlens.operators.temporal import (
    count_responses,
    explode_horizon_periods,
    time_bounds,
)
from feedlens.plans.producer.seen import filter_unseen_posts
from feedlens.schemas import POST_CONTENT_KEY, POST_FIELDS
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.sources.topics import filter_topics
from feedlens.streaming.runner import Batch, StreamingQueryGroup
from feedlens.workspace import Workspace


def find_unpublished_posts(
    listings: DataFrame, routes: DataFrame, seen_ids: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the earliest listing of each new, routed post whose content matches no message."""
    join_keys = ["title", "subreddit", "created_utc"]
    first_listings = earliest_per_key(
        listings.select("post_id", *join_keys, "fetched_at"), ["post_id"], "fetched_at"
    )
    expected = route_topics(
        filter_unseen_posts(first_listings, seen_ids).dropna(subset=join_keys), routes
    )
    published = (
        parse_posts(messages.select("value"), *POST_CONTENT_KEY)
        .toDF(*join_keys)
        .distinct()
    )
    unpublished = look_up(expected, published, join_keys, "left_anti")
    return unpublished.select("post_id", "topic", *join_keys, "fetched_at")


def unpublished_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polled posts that should have been published but are missing from all topics."""
    tables = ("listings", "routes", "seen_ids", "topic_messages")
    return find_unpublished_posts(*map(Dataset(spark, data_dir).read, tables))


def compute_archive_coverage(
    messages: DataFrame, archives: Mapping[str, DataFrame]
) -> DataFrame:
    """Count parseable messages and how many of them are archived, per topic and hour sent.

    A message counts as archived if a row in its topic's archive matches on all six post fields.
    """
    post = struct(*POST_FIELDS).alias("post")
    archived = union_all(
        df.select(lit(topic).alias("topic"), post) for topic, df in archives.items()
    )
    return (
        parse_posts(filter_topics(messages, list(archives)))
        .dropna(how="all", subset=list(POST_FIELDS))
        .groupBy("topic", period_start("msg_time", HOUR).alias("sent_hour"), post)
        .agg(count("*").alias("copies"))
        .join(
            archived.distinct().withColumn("found", lit(1)), ["topic", "post"], "left"
        )
        .groupBy("topic", "sent_hour")
        .agg(
            F.sum("copies").alias("message_count"),
            F.sum(col("copies") * zeroifnull("found")).alias("archived_count"),
        )
        .withColumn("archived_share", col("archived_count") / col("message_count"))
    )


def archive_coverage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly archive coverage per topic to reveal consumer outages."""
    dataset = Dataset(spark, data_dir)
    return compute_archive_coverage(
        dataset.read_for_parsing("topic_messages"), dataset.archive_by_topic()
    )


def match_listings_to_messages(
    streams: StreamingQueryGroup,
    listings: DataFrame,
    messages: DataFrame,
    events: Table,
    matches: Table,
    max_delay: timedelta = HALF_HOUR,
) -> None:
    """Maintain, per listing, a count of same-content messages sent up to `max_delay` after it.

    Both streams are stored in `events`, so either side may arrive first or arbitrarily late. Each
    trigger recounts the listings close in time to its own events; read the current counts with
    `matches.newest`. A stream-stream join would produce every listing-message pair for a popular
    post, and would hold back listings that are still waiting for a match.
    """
    join_keys = ["content", "period"]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        events.append(_merge_events(batch_df), batch.label)
        affected = _with_time_buckets(events.last_commit(), max_delay)
        if events.commit_count() > 1:
            history = _with_time_buckets(
                _filter_to_time_range(events.read(), affected, 2 * max_delay), max_delay
            )
            affected = _merge_events(
                history.join(
                    affected.select(join_keys).distinct(), join_keys, "left_semi"
                )
            )
        match_counts = count_responses(affected, ["content"], "at", max_delay).filter(
            "post_id IS NOT NULL"
        )
        matches.append(
            match_counts.select(
                "post_id",
                col("at").alias("fetched_at"),
                "subreddit",
                col("answer_count").alias("message_count"),
                col("first_answer_at").alias("first_msg_time"),
            ),
            batch.label,
        )

    polled_posts = listings.withColumnsRenamed({"title": "text", "fetched_at": "at"})
    published_posts = parse_posts(messages, *POST_CONTENT_KEY).withColumnRenamed(
        "msg_time", "at"
    )
    event_stream = _to_events(polled_posts, 0, "post_id", "subreddit").unionByName(
        _to_events(published_posts, 1), allowMissingColumns=True
    )
    streams.start("match_sightings", event_stream, process_batch)


def stream_match_sightings_to_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report whether and when each listing's post reached a topic within 30 minutes."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    matches = workspace.table("matches")
    with workspace.streams() as streams:
        listings = dataset.stream("listings")
        messages = dataset.stream("topic_messages")
        match_listings_to_messages(
            streams, listings, messages, workspace.table("events"), matches
        )
    return matches.newest("post_id", "fetched_at")


def _to_events(posts: DataFrame, response_count: int, *extra_cols: str) -> DataFrame:
    """Convert posts with a complete content key to events, hashed to keep titles out of state."""
    return posts.dropna(subset=list(POST_CONTENT_KEY)).select(
        content_digest().alias("content"),
        "at",
        *extra_cols,
        lit(response_count).alias("answers")
    )


def _merge_events(events: DataFrame) -> DataFrame:
    """Deduplicate listing events and sum the counts of messages with the same content and time."""
    return events.groupBy(events.drop("answers").columns).agg(
        F.sum("answers").alias("answers")
    )


def _with_time_buckets(events: DataFrame, max_delay: timedelta) -> DataFrame:
    return events.withColumn(
        "period", explode_horizon_periods("at", col("answers") > 0, max_delay)
    )


def _filter_to_time_range(
    events: DataFrame, recent_events: DataFrame, margin: timedelta
) -> DataFrame:
    """Filter to the time range of `recent_events`, padded by `margin`. Older files are skipped."""
    start, end = time_bounds(recent_events, "at")
    return events.filter(
        col("at").between(add_duration(start, -margin), add_duration(end, margin))
    )
