"""Predict a post's subreddit from its title.

The model is a table of discriminative words. A word's gain for a subreddit is
(P(subreddit | word) - prior) / (1 - prior). Each word in a title casts a vote weighted by its
squared gain, and titles with no votes fall back to the majority class. The model is stored as a
sparse table, so it scales with the vocabulary and never has to fit on one machine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    struct,
)

from feedlens.functions.text import distinct_words
from feedlens.operators.posts import parse_posts
from feedlens.session import materialize
from feedlens.sources.dataset import Dataset
from feedlens.workspace import Workspace

# Sentinel token appended to every title, so its counts are the number of titles per class.
_PRIOR_TOKEN = ""

# Smoothing pseudo-count added to each word's total, which down-weights rare words.
_DOUBT = 2

# Smaller gains are noise. A word's class probabilities sum to one, so at most ten classes qualify.
_MIN_GAIN = 0.1

# Scale votes to integers so that their total does not depend on summation order.
_VOTE_SCALE = 1_000_000


def train_classifier(posts: DataFrame, routes: DataFrame) -> DataFrame:
    """Train on the titles of followed subreddits and return `word`, `candidate` and `vote`."""
    titles = posts.filter(col("text").isNotNull()).join(
        routes, "subreddit", "left_semi"
    )
    word_counts = materialize(
        titles.select(
            explode(array_append(distinct_words("text"), _PRIOR_TOKEN)).alias("word"),
            col("subreddit").alias("candidate"),
        )
        .groupBy("word", "candidate")
        .agg(count("*").alias("titles"))
    )
    class_counts = word_counts.filter(col("word") == _PRIOR_TOKEN)
    smoothed_total = class_counts.agg(F.sum("titles") + _DOUBT).scalar()
    priors = class_counts.select(
        "candidate", (col("titles") / smoothed_total).alias("prior")
    )
    word_totals = word_counts.groupBy("word").agg(
        (F.sum("titles") + _DOUBT).alias("word_titles")
    )

    gain = (col("titles") / col("word_titles") - col("prior")) / (1 - col("prior"))
    word_votes = (
        word_counts.join(word_totals, "word")
        .join(priors, "candidate")
        .filter(gain >= _MIN_GAIN)
        .select(
            "word", "candidate", (gain * gain * _VOTE_SCALE).cast("long").alias("vote")
        )
    )
    majority_class = class_counts.orderBy(desc("titles"), "candidate").limit(1)
    return word_votes.unionByName(
        majority_class.select("word", "candidate", lit(0).alias("vote"))
    )


def classify_titles(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Replace `text` with `predicted_subreddit`. The other columns must form a unique key."""
    key_cols = posts.drop("text").columns
    fallback = (
        model.filter(col("word") == _PRIOR_TOKEN).agg(F.max("candidate")).scalar()
    )
    return (
        posts.select(*key_cols, explode_outer(distinct_words("text")).alias("word"))
        .join(model, "word", "left")
        .groupBy(*key_cols, "candidate")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(key_cols)
        .agg(F.max(struct("votes", "candidate"))["candidate"].alias("winner"))
        .select(*key_cols, coalesce("winner", fallback).alias("predicted_subreddit"))
    )


def classify_subreddit_from_title(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict a followed subreddit for each titled line, using a model trained on the archives.

    The model is saved in the work directory and reused by later runs without retraining.
    """
    dataset = Dataset(spark, data_dir)
    model_table = Workspace(spark, work_dir).table("title_classifier")
    if not model_table.commit_count():
        model_table.append(train_classifier(dataset.archives(), dataset.read("routes")))
    posts = parse_posts(dataset.read_for_parsing("socket_lines"), "text", "subreddit")
    titles = posts.select("line_id", "subreddit", "text").dropna(subset=["text"])
    return classify_titles(titles, model_table.last_commit())
