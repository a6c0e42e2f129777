"""Average scores estimated from a stored random sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from feedlens.operators.sampling import sample_per_group
from feedlens.operators.sets import full_outer_join
from feedlens.sources.dataset import Dataset
from feedlens.workspace import Workspace


def sampled_average_score(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample and store scored posts (by default up to 200 per subreddit) and average the scores."""
    # Archives have no primary key, so use the file position to distinguish duplicate rows.
    position_cols = ["file_name", "row_index"]
    posts = Dataset(spark, data_dir).archives(*position_cols)
    scored_posts = posts.filter(col("score").isNotNull())
    sample_table = Workspace(spark, work_dir).table("sampled_posts")
    sampled_posts = sample_per_group(
        scored_posts, ["subreddit"], scored_posts.columns, sample_size, seed
    )
    sample_table.append(sampled_posts.drop(*position_cols))

    totals = scored_posts.groupBy("subreddit").agg(count("*").alias("score_count"))
    sample_stats = (
        sample_table.last_commit()
        .groupBy("subreddit")
        .agg(
            count("*").cast("int").alias("sample_size"),
            avg("score").alias("sample_average"),
        )
    )
    return full_outer_join(totals, sample_stats, ["subreddit"]).drop(
        "in_left", "in_right"
    )
