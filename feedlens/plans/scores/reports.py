"""Reports on archived posts by subreddit and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping_id, lit, unix_date, weekday

from feedlens.functions.numbers import merged_average, score_partial_aggregates
from feedlens.functions.times import (
    created_at,
    created_day,
    has_creation_time,
    parse_iso_time,
    utc_hour,
)
from feedlens.operators.ranking import rank_by_count
from feedlens.operators.temporal import join_as_of
from feedlens.plans.consumer.averages import log_readings
from feedlens.sources.dataset import Dataset


def rollup(posts: DataFrame) -> DataFrame:
    """Compute post count, average score and maximum score at four grains.

    The grains are 'subreddit_day', 'subreddit', 'day' and 'all'. Posts without a valid creation
    time are grouped under a null day; `grain` distinguishes such null groups from subtotals.
    Subtotals are computed from partial aggregates at the finest grain, not from the raw posts.
    """
    partial_aggregates = posts.groupBy("subreddit", created_day()).agg(
        count("*").alias("post_count"),
        *score_partial_aggregates(),
        F.max("score").alias("max_score"),
    )
    grains = lit(["subreddit_day", "subreddit", "day", "all"])
    return (
        partial_aggregates.cube("subreddit", "created_day")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            F.sum("post_count").alias("post_count"),
            merged_average().alias("average_score"),
            F.max("max_score").alias("max_score"),
        )
        .select(
            "grain",
            "subreddit",
            "created_day",
            "post_count",
            "average_score",
            "max_score",
        )
    )


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posts and scores by subreddit and creation day, with subtotals and a grand total."""
    return rollup(Dataset(spark, data_dir).archives())


def compute_moving_averages(posts: DataFrame) -> DataFrame:
    """Compute daily, seven-day and cumulative mean scores per subreddit and creation day.

    The seven-day window covers the current day and the six preceding calendar days. All posts are
    weighted equally.
    """
    day_window = Window.partitionBy("subreddit").orderBy("day_no")
    frame_starts = {
        "day_average": 0,
        "week_average": -6,
        "running_average": Window.unboundedPreceding,
    }
    return (
        posts.filter(has_creation_time())
        .groupBy("subreddit", created_day())
        .agg(count("*").alias("post_count"), *score_partial_aggregates())
        .withColumn("day_no", unix_date("created_day"))
        .select(
            "subreddit",
            "created_day",
            "post_count",
            *(
                merged_average(day_window.rangeBetween(start, 0)).alias(name)
                for name, start in frame_starts.items()
            ),
        )
    )


def moving_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subreddit's daily, rolling seven-day and cumulative average score."""
    return compute_moving_averages(Dataset(spark, data_dir).archives())


def aggregate_by_weekday_and_hour(posts: DataFrame) -> DataFrame:
    """Compute post count, share and mean score per subreddit, UTC weekday (Monday=1) and hour."""
    post_count = count("*")
    return (
        posts.filter(has_creation_time())
        .groupBy(
            "subreddit",
            (weekday(created_day()) + 1).alias("weekday_no"),
            utc_hour(created_at()).alias("hour_no"),
        )
        .agg(
            post_count.alias("post_count"),
            (
                post_count / F.sum(post_count).over(Window.partitionBy("subreddit"))
            ).alias("post_share"),
            avg("score").alias("average_score"),
        )
    )


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subreddit's post volume and average score by weekday and hour."""
    return aggregate_by_weekday_and_hour(Dataset(spark, data_dir).archives())


def rank_subreddits_by_day(posts: DataFrame) -> DataFrame:
    """Rank subreddits by daily post count and compute the rank change from the previous day."""
    daily_counts = (
        posts.filter(has_creation_time() & col("subreddit").isNotNull())
        .groupBy(created_day(), "subreddit")
        .agg(count("*").alias("post_count"))
    )
    day_window = Window.partitionBy("subreddit").orderBy(unix_date("created_day"))
    return (
        rank_by_count(daily_counts, "created_day", "post_count", "rank_no")
        .select("created_day", "subreddit", "post_count", "rank_no")
        .withColumn(
            "previous_rank", F.max("rank_no").over(day_window.rangeBetween(-1, -1))
        )
        .withColumn("places_gained", col("previous_rank") - col("rank_no"))
    )


def subreddit_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily subreddit rankings by post count, with day-over-day rank changes."""
    return rank_subreddits_by_day(Dataset(spark, data_dir).archives())


def join_logged_average_as_of(posts: DataFrame, score_log: DataFrame) -> DataFrame:
    """Join each post to its subreddit's latest logged average as of the post's ingest time.

    Posts without a subreddit or a parseable ingest time are excluded.
    """
    timestamped_posts = posts.select(
        "text", "subreddit", "score", parse_iso_time("ingest_time").alias("ingested_at")
    ).dropna(subset=["subreddit", "ingested_at"])
    return (
        join_as_of(
            timestamped_posts,
            "ingested_at",
            log_readings(score_log),
            "snapshot_time",
            "subreddit",
        )
        .withColumnRenamed("average_score", "logged_average")
        .withColumn("above_average", col("score") > col("logged_average"))
    )


def score_versus_logged_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived post's score with its subreddit's running average at ingest time."""
    dataset = Dataset(spark, data_dir)
    return join_logged_average_as_of(dataset.archives(), dataset.read("score_log"))
