"""Cluster subreddits by their hourly posting activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    row_number,
    sqrt,
    zip_with,
)

from feedlens.functions.times import created_at, has_creation_time, utc_hour
from feedlens.session import materialize
from feedlens.sources.dataset import Dataset

_HOURS = range(24)
_MAX_ITERATIONS = 1000
_SEEDS = range(10)


def build_hourly_profiles(posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Build a `profile` of post shares by UTC hour for each non-null subreddit with enough posts."""
    hourly_shares = (count_if(col("hour") == hour) / count("*") for hour in _HOURS)
    return (
        posts.filter(has_creation_time() & col("subreddit").isNotNull())
        .select("subreddit", utc_hour(created_at()).alias("hour"))
        .groupBy("subreddit")
        .agg(count("*").alias("post_count"), array(*hourly_shares).alias("profile"))
        .filter(col("post_count") >= min_posts)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster profiles with k-means and compute each subreddit's `distance` from its centroid.

    Clusters are non-empty and numbered from 1, ordered by their minimum subreddit name.
    """
    assignments = _assign_clusters(materialize(profiles), num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("centre"),
        row_number().over(Window.orderBy(F.min("subreddit"))).alias("cluster_no"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "subreddit", "post_count", "cluster_no", distance.alias("distance")
    )


def cluster_subreddits_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subreddits into four clusters by hourly activity, for poll scheduling."""
    return cluster_profiles(build_hourly_profiles(Dataset(spark, data_dir).archives()))


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster` column, retrying with a new seed if k-means produces an empty cluster."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", col("profile"))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        k_means = KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=_MAX_ITERATIONS)
        model = k_means.setPredictionCol("cluster").fit(features_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"K-means has not converged in {_MAX_ITERATIONS} iterations."
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"K-means found no {num_clusters} clusters in {len(_SEEDS)} attempts."
    )
