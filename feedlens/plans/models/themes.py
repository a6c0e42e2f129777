"""Discover themes in post titles with unsupervised topic modelling."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit

from feedlens.functions.text import distinct_words
from feedlens.operators.mixture import fit_themes
from feedlens.sources.dataset import Dataset


def compute_theme_distribution(
    posts: DataFrame, themes: int = 12, num_label_words: int = 8
) -> DataFrame:
    """Return the count, subreddit share and mean score of titled posts per subreddit and theme.

    Themes are fitted on titles only and labelled with their most representative `theme_words`.
    Titles that are empty after stop word removal get a null theme, so the shares sum to one.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    words = F.filter(distinct_words("text"), lambda word: ~word.isin(stop_words)).alias(
        "words"
    )
    titles = posts.filter(col("text").isNotNull()).select("subreddit", "score", words)
    model = fit_themes(titles, "words", themes)
    labels = lit(
        [
            " ".join(top_words)
            for top_words in model.typical_words(titles, "words", num_label_words)
        ]
    )
    post_count = count("*")
    return (
        titles.withColumn("theme_no", model.theme_of("words") + 1)
        .groupBy("subreddit", "theme_no")
        .agg(
            get(labels, col("theme_no") - 1).alias("theme_words"),
            post_count.alias("post_count"),
            (
                post_count / F.sum(post_count).over(Window.partitionBy("subreddit"))
            ).alias("post_share"),
            avg("score").alias("average_score"),
        )
    )


def discover_title_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 12 themes on archived titles; return their distribution and mean scores per subreddit."""
    return compute_theme_distribution(Dataset(spark, data_dir).archives())
