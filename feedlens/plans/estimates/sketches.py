"""Estimates from mergeable sketches of bounded size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from feedlens.functions.text import words
from feedlens.functions.times import utc_day
from feedlens.operators.bloom import build_filter, probe_filter
from feedlens.operators.posts import parse_posts
from feedlens.plans.line_feed.statistics import ARRIVAL_WINDOWS
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.streaming.runner import StreamingQueryGroup
from feedlens.streaming.windows import TimeWindows
from feedlens.workspace import Workspace

# HyperLogLog with 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14

# Pre-merge word sketches in this many groups so that no single task receives every partial sketch.
_MERGE_GROUPS = 256


def build_daily_post_sketches(listings: DataFrame) -> DataFrame:
    """Compute the exact row count (`sightings`) and a post id HLL `sketch` per subreddit and day."""
    return listings.groupBy(
        "subreddit", utc_day("fetched_at").alias("fetched_day")
    ).agg(
        count("*").alias("sightings"),
        hll_sketch_agg("post_id", _HLL_BITS).alias("sketch"),
    )


def estimate_distinct_posts(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge daily sketches by `keys` to estimate distinct posts, deduplicated across days."""
    return sketches.groupBy(*keys).agg(
        F.sum("sightings").alias("sightings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_posts"),
    )


def approx_distinct_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct posts polled per subreddit, by day and overall (null `fetched_day`)."""
    table = Workspace(spark, work_dir).table("post_sketches")
    table.append(build_daily_post_sketches(Dataset(spark, data_dir).read("listings")))
    sketches = table.last_commit()
    daily_counts = sketches.withColumn(
        "distinct_posts", hll_sketch_estimate("sketch")
    ).drop("sketch")
    return daily_counts.unionByName(
        estimate_distinct_posts(sketches, "subreddit"), allowMissingColumns=True
    )


def estimate_score_quantiles(
    posts: DataFrame, percents: Sequence[int] = (50, 90, 99), rank_error: float = 0.0005
) -> DataFrame:
    """Estimate score percentiles per subreddit (grain 'subreddit') and overall (grain 'all').

    Uses a single shuffle. Each estimate is an observed score whose relative rank error within its
    group is at most `rank_error`.
    """
    probabilities = [percent / 100 for percent in percents]
    return (
        posts.filter(col("score").isNotNull())
        .rollup("subreddit")
        .agg(
            when(grouping("subreddit") == 1, "all")
            .otherwise("subreddit")
            .alias("grain"),
            count("*").alias("score_count"),
            percentile_approx("score", probabilities, ceil(1 / rank_error)).alias(
                "score_estimate"
            ),
        )
        .withColumn("percent", lit(list(percents)))
        .selectExpr(
            "grain",
            "subreddit",
            "score_count",
            "inline(arrays_zip(percent, score_estimate))",
        )
        .select("grain", "subreddit", "percent", "score_count", "score_estimate")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper score percentiles per subreddit and across all stored posts."""
    return estimate_score_quantiles(Dataset(spark, data_dir).stored_core_posts())


def estimate_frequent_words(
    posts: DataFrame, key: str, min_support: float = 0.002
) -> DataFrame:
    """Estimate counts of the words that make up at least `min_support` of title words per `key`.

    The frequent-items sketch has a maximum error of 3.5 / (items tracked) of the total, here
    `min_support` / 8. Filtering at 0.75 * `min_support` therefore returns every word that reaches
    `min_support` and none below half of it. The full vocabulary is never shuffled.
    """
    max_items_tracked = lit(ceil(28 / min_support))
    top_k = lit(ceil(2 / min_support))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        posts.select(
            key, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"), "text"
        )
        .select(key, "merge_group", explode(words("text")).alias("word"))
        .groupBy(key, "merge_group")
        .agg(
            count("*").alias("total_words"),
            call_function(
                "approx_top_k_accumulate", col("word"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy(key)
        .agg(F.sum("total_words").alias("total_words"), merged_sketch.alias("sketch"))
        .select(
            "*", inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
        )
        .filter(col("count") >= col("total_words") * 0.75 * min_support)
        .selectExpr(key, "item AS word", "count AS estimated_count", "total_words")
    )


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent title words in each archive, with approximate counts."""
    return estimate_frequent_words(Dataset(spark, data_dir).archives(), "archive_no")


def approx_seen_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check polled ids against a stored Bloom filter of seen ids, with no false negatives."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark, work_dir).table("seen_filter")
    table.append(build_filter(dataset.read("seen_ids"), "post_id"))
    polled_ids = (
        dataset.read("listings").groupBy("post_id").agg(count("*").alias("sightings"))
    )
    return probe_filter(polled_ids, "post_id", table.last_commit(), "maybe_seen")


def write_active_subreddits(
    streams: StreamingQueryGroup,
    lines: DataFrame,
    table: Table,
    windows: TimeWindows = ARRIVAL_WINDOWS,
) -> None:
    """Write each window's line count and approximate distinct subreddit count in update mode."""
    subreddit_count = hll_sketch_estimate(hll_sketch_agg("subreddit", _HLL_BITS))
    window_counts = windows.aggregate(
        parse_posts(lines, "subreddit"),
        [count("*").alias("post_count"), subreddit_count.alias("active_subreddits")],
    )
    streams.write(
        "keep_active_subreddits", window_counts.drop("window_end"), table, "update"
    )


def stream_approx_active_subreddits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct subreddits in each 30-minute window of the line feed."""
    work = Workspace(spark, work_dir)
    table = work.table("active_subreddits")
    with work.streams() as streams:
        write_active_subreddits(
            streams, Dataset(spark, data_dir).stream("socket_lines"), table
        )
    return table.newest("window_start")
