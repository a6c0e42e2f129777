"""Trending words in post titles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, unix_date, zeroifnull

from feedlens.functions.text import distinct_words
from feedlens.functions.times import created_day, has_creation_time
from feedlens.operators.ranking import top_per_group
from feedlens.schemas import POST_CONTENT_KEY
from feedlens.sources.dataset import Dataset


def find_trending_words(
    posts: DataFrame, limit: int = 20, min_posts: int = 3
) -> DataFrame:
    """Return each creation day's top words by post count growth over the previous calendar day.

    Posts are deduplicated before counting. `growth` applies add-one smoothing to both counts, so
    it is defined for new words and does not favour the rarest.
    """
    day_window = Window.partitionBy("word").orderBy(unix_date("created_day"))
    previous_count = zeroifnull(
        F.max("post_count").over(day_window.rangeBetween(-1, -1))
    )
    trending_words = (
        posts.filter(has_creation_time() & col("text").isNotNull())
        .select(*POST_CONTENT_KEY)
        .distinct()
        .select(created_day(), "text")
        .select("created_day", explode(distinct_words("text")).alias("word"))
        .groupBy("created_day", "word")
        .agg(count("*").alias("post_count"))
        .withColumn("previous_count", previous_count)
        .withColumn("growth", (col("post_count") + 1) / (col("previous_count") + 1))
        .filter((col("post_count") >= min_posts) & (col("growth") > 1))
    )
    order_by = [desc("growth"), desc("post_count"), "word"]
    return top_per_group(trending_words, ["created_day"], order_by, limit).select(
        "created_day", "rank_no", "word", "post_count", "previous_count", "growth"
    )


def trending_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top twenty title words by day-over-day growth."""
    return find_trending_words(Dataset(spark, data_dir).archives())
