"""Write polled listings to the landing zone and query their latest posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from feedlens.operators.ranking import latest_per_key, top_per_group
from feedlens.sources.dataset import Dataset
from feedlens.sources.landing import land_listings, scan_listings
from feedlens.workspace import Workspace


def land_and_scan_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the listings as JSON Lines partitioned by day, then read them back."""
    landing_path = Workspace(spark, work_dir).path("landed_listings")
    land_listings(Dataset(spark, data_dir).read("listings"), landing_path)
    return scan_listings(spark, landing_path)


def get_latest_posts(listings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest record of each subreddit's `limit` most recently created posts.

    Null creation times sort last, and ties are broken by descending `post_id`.
    """
    posts = latest_per_key(listings.drop("poll_id"), ["post_id"], "fetched_at")
    order_by = [desc_nulls_last("created_utc"), desc("post_id")]
    return top_per_group(posts, ["subreddit"], order_by, limit).select(
        "subreddit",
        "rank_no",
        "post_id",
        "title",
        "score",
        "num_comments",
        "created_utc",
    )


def newest_posts_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten newest posts per subreddit, matching a poller's initial request."""
    return get_latest_posts(Dataset(spark, data_dir).read("listings"))
