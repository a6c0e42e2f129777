"""Statistics on each subreddit's heavy-tailed score distribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from feedlens.functions.numbers import histogram_stddev
from feedlens.operators.clipping import sigma_clip
from feedlens.operators.percentiles import build_cumulative_histogram, percentile
from feedlens.sources.dataset import Dataset


def describe_scores(posts: DataFrame) -> DataFrame:
    """Compute score min, max, exact percentiles and sample standard deviation per subreddit."""
    return (
        build_cumulative_histogram(posts, ["subreddit"], "score")
        .groupBy("subreddit")
        .agg(
            F.sum("copies").alias("score_count"),
            F.min("score").alias("min_score"),
            *(
                percentile("score", percent).alias(f"p{percent}")
                for percent in (25, 50, 75, 99)
            ),
            F.max("score").alias("max_score"),
            histogram_stddev("score", "copies").alias("score_stddev"),
        )
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact percentiles and spread of each subreddit's archived scores."""
    return describe_scores(Dataset(spark, data_dir).archives())


def regress_comments_on_score(posts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope of comments on score per subreddit.

    Each is null when a constant variable makes it undefined. Negative comment counts mean
    "unknown" and are excluded.
    """

    def variance(col_name: str) -> Column:
        return when(F.min(col_name) < F.max(col_name), var_pop(col_name))

    covariance = covar_pop("score", "num_comments")
    correlation = covariance / sqrt(variance("score") * variance("num_comments"))
    return (
        posts.filter(col("score").isNotNull() & (col("num_comments") >= 0))
        .groupBy("subreddit")
        .agg(
            count("*").alias("pair_count"),
            avg("score").alias("average_score"),
            avg("num_comments").alias("average_comments"),
            correlation.alias("correlation"),
            (covariance / variance("score")).alias("comments_per_point"),
        )
    )


def score_comment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate comment counts with scores per subreddit, over both feeds' stored posts."""
    return regress_comments_on_score(Dataset(spark, data_dir).stored_core_posts())


def compute_sigma_clipped_averages(posts: DataFrame) -> DataFrame:
    """Compute each subreddit's mean score after iterating three-sigma clipping to convergence."""
    return sigma_clip(posts, "subreddit", "score").select(
        "subreddit",
        col("value_count").alias("score_count"),
        "kept_count",
        col("passes").alias("rounds"),
        col("kept_average").alias("clipped_average"),
        col("kept_max").alias("max_kept"),
    )


def clipped_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an average score per subreddit that is robust to outliers such as viral posts."""
    return compute_sigma_clipped_averages(Dataset(spark, data_dir).archives())
