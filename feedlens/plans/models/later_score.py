"""Predict a post's later score from its first sighting."""

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    when,
    zeroifnull,
)

from feedlens.functions.numbers import signed_exp, signed_log
from feedlens.functions.times import (
    HOUR,
    epoch_seconds,
    has_creation_time,
    seconds_between,
)
from feedlens.operators.ranking import number_rows
from feedlens.plans.scores.growth import get_first_and_latest_scores
from feedlens.sources.dataset import Dataset
from feedlens.sources.files import Folder
from feedlens.workspace import Workspace

# Scores are 32-bit integers, which bounds a prediction on the log scale.
_LOG_SCORE_LIMIT = 21.5


def build_score_examples(listings: DataFrame, min_wait: timedelta = HOUR) -> DataFrame:
    """Return posts seen again with a score at least `min_wait` later, adding `wait_seconds`."""
    posts = get_first_and_latest_scores(listings, "num_comments", "created_utc")
    examples = posts.withColumn(
        "wait_seconds", seconds_between("first_at", "latest_at")
    )
    return examples.filter(col("wait_seconds") >= min_wait.total_seconds()).drop(
        "latest_at"
    )


def train_score_model(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log-scale score growth in a single pass."""
    features = _build_features()
    growth = signed_log("latest_score") - signed_log("first_score")
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(
            labelCol="growth", predictionCol="expected_growth", regParam=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumns({**features, "growth": growth})
    )


def predict_scores(sightings: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_score`, the score expected after `wait_seconds`.

    `sightings` must also contain `first_at`, `first_score`, `num_comments` and `created_utc`.
    """
    log_score = signed_log("first_score") + col("expected_growth")
    clipped = greatest(lit(-_LOG_SCORE_LIMIT), least(log_score, lit(_LOG_SCORE_LIMIT)))
    return model.transform(sightings.withColumns(_build_features())).select(
        *sightings.columns, signed_exp(clipped).alias("predicted_score")
    )


def predict_later_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on the earliest 80% of posts with repeat sightings and predict scores for the rest.

    The model is saved as `score_model` in the work directory and reused by later runs. With no
    saved model or training data, the prediction falls back to the post's first score.
    """
    examples = build_score_examples(Dataset(spark, data_dir).read("listings"))
    numbered = number_rows(examples, [], ["first_at", "post_id"], "example_no")
    training_size = numbered.count() * 4 // 5
    holdout = numbered.filter(col("example_no") > training_size)

    folder = Folder(spark, Workspace(spark, work_dir).folder)
    if folder.exists("score_model"):
        predictions = predict_scores(
            holdout, PipelineModel.load(folder.path("score_model"))
        )
    elif training_size:
        model = train_score_model(numbered.filter(col("example_no") <= training_size))
        with folder.publishing("score_model") as path:
            model.save(path)
        predictions = predict_scores(holdout, model)
    else:
        predictions = holdout.withColumn(
            "predicted_score", col("first_score").cast("double")
        )
    return predictions.select(
        "post_id",
        "first_score",
        col("latest_score").alias("later_score"),
        "predicted_score",
    )


def _build_features() -> dict[str, Column]:
    """Build features that capture a post's remaining growth, since scores plateau with age.

    For each time scale, `ahead_*` is the log ratio of a saturation curve at the later and first ages.
    """
    raw_age_hours = (epoch_seconds("first_at") - col("created_utc")) / 3600
    age_hours = when(has_creation_time() & (raw_age_hours >= 0), raw_age_hours)
    wait_hours = col("wait_seconds") / 3600
    log_score = signed_log("first_score")
    features = {
        "level": log_score,
        "sign": signum("first_score"),
        "comments": log1p(greatest("num_comments", lit(0))),
        "age_unknown": age_hours.isNull().cast("double"),
        "log_age": zeroifnull(log1p(age_hours)),
        "log_wait": log1p(wait_hours),
    }
    for hours in (1, 6, 24):
        log_saturation = [
            log(1.02 - exp(-age / hours)) for age in (age_hours, age_hours + wait_hours)
        ]
        log_ratio = zeroifnull(log_saturation[1] - log_saturation[0])
        features[f"ahead_{hours}"] = log_ratio
        features[f"ahead_{hours}_signed"] = log_ratio * features["sign"]
        features[f"ahead_{hours}_level"] = log_ratio * log_score
    return features
