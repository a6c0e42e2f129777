"""Data quality checks on polling: yield, frequency and consistency between polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
)

from feedlens.functions.numbers import floor_div
from feedlens.functions.times import HOUR, created_at, has_creation_time, period_start
from feedlens.sources.dataset import Dataset

# Post fields that should never change, unlike the score and comment count.
_IMMUTABLE_FIELDS = ("title", "subreddit", "created_utc")


def compute_poll_yield(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """Count polls, fetched rows and new posts (within the run and overall) per iteration."""
    poll_posts = listings.select("poll_id", "post_id").distinct()
    poll_sizes = listings.groupBy("poll_id").agg(count("*").alias("sightings"))
    poll_stats = (
        polls.join(poll_sizes, "poll_id", "left")
        .groupBy("iteration")
        .agg(
            count("*").alias("poll_count"),
            count_if(col("sightings").isNull()).alias("empty_polls"),
            F.sum("sightings").alias("sightings"),
        )
    )
    first_in_run = (
        poll_posts.join(polls, "poll_id")
        .groupBy("run_id", "post_id")
        .agg(F.min(struct("polled_at", "poll_id", "iteration")).alias("poll"))
    )
    first_overall = first_in_run.groupBy("post_id").agg(F.min("poll").alias("poll"))

    def count_by_iteration(first_polls: DataFrame, output_col: str) -> DataFrame:
        return first_polls.groupBy("poll.iteration").agg(count("*").alias(output_col))

    return (
        poll_stats.join(
            count_by_iteration(first_in_run, "new_to_run"), "iteration", "left"
        )
        .join(count_by_iteration(first_overall, "new_overall"), "iteration", "left")
        .fillna(0)
    )


def poll_yield_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetched rows and new posts per iteration as the poll size grows."""
    dataset = Dataset(spark, data_dir)
    return compute_poll_yield(dataset.read("polls"), dataset.read("listings"))


def estimate_max_poll_intervals(
    listings: DataFrame, posts_per_poll: int = 10
) -> DataFrame:
    """Find each subreddit's peak posting hour and the time it takes to fill a poll at that rate.

    A polling interval longer than `pause_seconds` misses posts at peak load. Ties between hours
    are broken in favour of the latest.
    """
    hour = period_start(created_at(), HOUR).alias("peak_hour")
    return (
        listings.filter(has_creation_time() & col("subreddit").isNotNull())
        .groupBy("subreddit", hour)
        .agg(count_distinct("post_id").alias("peak_posts"))
        .groupBy("subreddit")
        .agg(F.max(struct("peak_posts", "peak_hour")).alias("peak"))
        .select("subreddit", "peak.peak_hour", "peak.peak_posts")
        .withColumn(
            "pause_seconds", floor_div(lit(3600 * posts_per_poll), col("peak_posts"))
        )
    )


def polling_pause_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the longest interval between ten-post polls that handles each subreddit's peak."""
    return estimate_max_poll_intervals(Dataset(spark, data_dir).read("listings"))


def find_inconsistent_posts(listings: DataFrame) -> DataFrame:
    """Find posts whose listings differ in an immutable field, and flag the fields that differ.

    A null counts as different from any non-null value. Content-based matching misses such posts.
    """
    conflict_flags = {
        f"{field}_differs": (count(field) > 0)
        & ((count(field) < count("*")) | (F.min(field) != F.max(field)))
        for field in _IMMUTABLE_FIELDS
    }
    return (
        listings.groupBy("post_id")
        .agg(
            count("*").alias("sightings"),
            *(flag.alias(name) for name, flag in conflict_flags.items()),
        )
        .filter(greatest(*conflict_flags))
    )


def conflicting_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posts whose listings conflict on title, subreddit or creation time."""
    return find_inconsistent_posts(Dataset(spark, data_dir).read("listings"))
