"""Data quality checks on the archives, which store posts without validation."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from feedlens.functions.numbers import merged_average, score_partial_aggregates
from feedlens.functions.times import has_creation_time, parse_iso_time
from feedlens.operators.percentiles import build_cumulative_histogram, percentile
from feedlens.operators.sets import union_all
from feedlens.schemas import POST_CONTENT_KEY
from feedlens.sources.dataset import Dataset, with_archive_no


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, plus total and all-null row counts."""
    all_null = reduce(and_, (col(name).isNull() for name in df.columns))
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(all_null).alias("blank_row_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and distinct counts for each column of each archive."""
    return union_all(
        with_archive_no(profile_columns(posts), topic)
        for topic, posts in Dataset(spark, data_dir).archive_by_topic().items()
    )


def compute_ingest_delays(posts: DataFrame) -> DataFrame:
    """Compute exact percentiles of creation-to-ingest delay per subreddit, in whole seconds.

    Negative delays are caused by clock skew. They are counted separately and excluded from the
    percentiles.
    """
    delay = unix_seconds(parse_iso_time("ingest_time")) - floor("created_utc")
    delays = posts.filter(has_creation_time()).select("subreddit", delay.alias("delay"))
    flagged_delays = delays.withColumn("is_negative", col("delay") < 0)
    is_negative = col("is_negative")
    valid_delay = when(~is_negative, col("delay"))
    return (
        build_cumulative_histogram(
            flagged_delays, ["subreddit", "is_negative"], "delay"
        )
        .groupBy("subreddit")
        .agg(
            F.sum(when(is_negative, 0).otherwise(col("copies"))).alias("post_count"),
            F.sum(when(is_negative, col("copies")).otherwise(0)).alias(
                "negative_count"
            ),
            percentile(valid_delay, 50).alias("median_seconds"),
            percentile(valid_delay, 95).alias("p95_seconds"),
            F.max(valid_delay).alias("max_seconds"),
        )
    )


def ingest_delay_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the creation-to-ingest delay of archived posts per subreddit."""
    return compute_ingest_delays(Dataset(spark, data_dir).archives())


def compare_raw_and_deduplicated_averages(posts: DataFrame) -> DataFrame:
    """Compute each subreddit's average score before and after deduplication.

    The deduplication key is title, subreddit and creation time; rows with a null in any of these
    are dropped. Each post keeps its earliest ingested score, with ties broken by lowest score.
    """
    ingest_order = struct(
        col("ingested_at").isNull(), "ingested_at", col("score").isNull(), "score"
    )
    return (
        posts.dropna(subset=list(POST_CONTENT_KEY))
        .withColumn("ingested_at", parse_iso_time("ingest_time"))
        .groupBy(*POST_CONTENT_KEY)
        .agg(
            count("*").alias("copies"),
            *score_partial_aggregates(),
            min_by("score", ingest_order).alias("first_score"),
        )
        .groupBy("subreddit")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("post_count"),
            merged_average().alias("raw_average"),
            avg("first_score").alias("post_average"),
        )
    )


def average_score_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicates from replays and producer restarts bias each subreddit's average."""
    return compare_raw_and_deduplicated_averages(Dataset(spark, data_dir).archives())
