"""Score growth across successive listings of a post."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    max_by,
    min_by,
    struct,
    when,
)

from feedlens.functions.numbers import floor_div
from feedlens.functions.times import (
    created_day,
    epoch_seconds,
    has_creation_time,
    seconds_between,
)
from feedlens.operators.ranking import latest_per_key, top_per_group
from feedlens.sources.dataset import Dataset


def get_first_and_latest_scores(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each post's first and latest non-null score and their fetch times.

    Posts with no score are excluded. `extra_cols` are taken from the first listing with a score.
    """
    first_values = struct(col("score").alias("first_score"), *extra_cols)
    return (
        listings.filter(col("score").isNotNull())
        .groupBy("post_id")
        .agg(
            min_by(first_values, "fetched_at").alias("first"),
            max_by("score", "fetched_at").alias("latest_score"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("latest_at"),
        )
        .select("post_id", "first.*", "latest_score", "first_at", "latest_at")
    )


def compute_first_and_latest_averages(listings: DataFrame) -> DataFrame:
    """Average posts' first and latest scores by the subreddit of their first scored listing."""
    return (
        get_first_and_latest_scores(listings, "subreddit")
        .groupBy("subreddit")
        .agg(
            count("*").alias("post_count"),
            count_if(col("first_score") != col("latest_score")).alias("changed_count"),
            avg("first_score").alias("first_average"),
            avg("latest_score").alias("latest_average"),
        )
    )


def first_versus_latest_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the average first observed score understates the average latest score."""
    return compute_first_and_latest_averages(Dataset(spark, data_dir).read("listings"))


def get_daily_top_posts(listings: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top posts by latest score for each subreddit and creation day."""
    scored_listings = listings.filter(col("score").isNotNull()).drop("poll_id")
    posts = latest_per_key(scored_listings, ["post_id"], "fetched_at").filter(
        has_creation_time()
    )
    group_cols = ["subreddit", "created_day"]
    order_by = [desc("score"), "post_id"]
    return top_per_group(
        posts.select("*", created_day()), group_cols, order_by, limit
    ).select(*group_cols, "rank_no", "post_id", "title", "score", "num_comments")


def top_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three highest-scoring posts per subreddit and creation day."""
    return get_daily_top_posts(Dataset(spark, data_dir).read("listings"))


def get_fastest_rising_posts(
    listings: DataFrame, limit: int = 10, min_seconds: int = 60
) -> DataFrame:
    """Return each subreddit's top posts by hourly score gain between first and latest listing."""
    score_gains = (
        get_first_and_latest_scores(listings, "subreddit")
        .select(
            "subreddit",
            "post_id",
            (col("latest_score").cast("long") - col("first_score")).alias("score_gain"),
            seconds_between("first_at", "latest_at").alias("observed_seconds"),
        )
        .filter((col("score_gain") > 0) & (col("observed_seconds") >= min_seconds))
    )
    hourly_gain = floor_div(col("score_gain") * 3600, col("observed_seconds"))
    growth_rates = score_gains.withColumn("points_per_hour", hourly_gain)
    order_by = [desc("points_per_hour"), "post_id"]
    return top_per_group(growth_rates, ["subreddit"], order_by, limit).select(
        "subreddit",
        "rank_no",
        "post_id",
        "score_gain",
        "observed_seconds",
        "points_per_hour",
    )


def rising_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subreddit's ten fastest-rising posts."""
    return get_fastest_rising_posts(Dataset(spark, data_dir).read("listings"))


def aggregate_scores_by_age(
    listings: DataFrame,
    bucket_start_minutes: Sequence[int] = (0, 5, 30, 120, 720, 1440, 4320),
) -> DataFrame:
    """Compute the mean score and comment count per subreddit and post age bucket.

    Only a post's latest listing in each bucket is used. Listings without a score, or whose
    creation time is invalid or after the fetch time, are excluded.
    """
    age = epoch_seconds("fetched_at") - col("created_utc")
    age_bucket = coalesce(
        *(
            when(age >= 60 * start, start)
            for start in sorted(bucket_start_minutes)[::-1]
        )
    )
    group_cols = ["subreddit", "age_from_minutes"]
    bucketed_listings = (
        listings.filter(
            col("score").isNotNull() & (col("created_utc") > 0) & (age >= 0)
        )
        .withColumn("age_from_minutes", age_bucket)
        .select(*group_cols, "post_id", "fetched_at", "score", "num_comments")
    )
    return (
        latest_per_key(bucketed_listings, [*group_cols, "post_id"], "fetched_at")
        .groupBy(group_cols)
        .agg(
            count("*").alias("post_count"),
            avg("score").alias("average_score"),
            avg("num_comments").alias("average_comments"),
        )
    )


def score_by_post_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how scores and comment counts grow with post age in each subreddit."""
    return aggregate_scores_by_age(Dataset(spark, data_dir).read("listings"))
