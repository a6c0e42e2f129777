"""Forecast each subreddit's half-hourly line count from its daily seasonality.

The model fits ln(1 + count), which dampens spikes, as a level plus Fourier terms with one and two
cycles per day. These terms are orthogonal over whole days, so least squares reduces to sums, and
empty windows contribute nothing and need no rows. Recent days are weighted more heavily. Each
harmonic is shrunk by the fraction of its power expected from noise alone, so low-volume subreddits
get a flat forecast.
"""

from datetime import date
from math import tau

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    date_diff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
    sin,
    try_divide,
    zeroifnull,
)

from feedlens.functions.times import (
    DAY,
    HALF_HOUR,
    day_start,
    period_index,
    period_start,
    add_duration,
    utc_day,
)
from feedlens.operators.posts import parse_posts
from feedlens.session import materialize
from feedlens.sources.dataset import Dataset

_SLOTS_PER_DAY = DAY // HALF_HOUR
_DAILY_HARMONICS = (1, 2)
_HALF_LIFE_DAYS = 4


def count_lines_per_half_hour(lines: DataFrame) -> DataFrame:
    """Count lines per subreddit and `window_start` as `post_count`."""
    window_start = period_start("received_at", HALF_HOUR).alias("window_start")
    grouped = parse_posts(lines, "subreddit").groupBy("subreddit", window_start)
    return grouped.agg(count("*").alias("post_count"))


def forecast_day(counts: DataFrame, subreddits: DataFrame, day: date) -> DataFrame:
    """Predict `forecast_count` for each subreddit and half hour of `day` from earlier counts."""
    window_starts = array(
        *(
            add_duration(day_start(day), slot * HALF_HOUR)
            for slot in range(_SLOTS_PER_DAY)
        )
    )
    log_forecast = col("level") + sum(
        col(name) * term for name, term in _fourier_terms().items()
    )
    return (
        subreddits.select("subreddit")
        .join(_fit_seasonal_model(counts, day), "subreddit", "left")
        .withColumn("window_start", explode(window_starts))
        .select(
            "subreddit",
            "window_start",
            expm1(greatest(log_forecast, lit(0.0))).alias("forecast_count"),
        )
    )


def forecast_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual counts per followed subreddit for the line feed's last day."""
    dataset = Dataset(spark, data_dir)
    counts = materialize(
        count_lines_per_half_hour(dataset.read_for_parsing("socket_lines"))
    )
    (last_day,) = counts.agg(utc_day(F.max("window_start"))).first()
    return (
        forecast_day(counts, dataset.read("routes"), last_day)
        .filter(col("window_start").isNotNull())
        .join(counts, ["subreddit", "window_start"], "left")
        .select(
            "subreddit",
            "window_start",
            zeroifnull("post_count").alias("actual_count"),
            "forecast_count",
        )
    )


def _fourier_terms() -> dict[str, Column]:
    angle = pmod(period_index("window_start", HALF_HOUR), lit(_SLOTS_PER_DAY)) * (
        tau / _SLOTS_PER_DAY
    )
    return {
        f"{name}_{harmonic}": trig_fn(angle * harmonic)
        for harmonic in _DAILY_HARMONICS
        for name, trig_fn in (("cos", cos), ("sin", sin))
    }


def _fit_seasonal_model(counts: DataFrame, day: date) -> DataFrame:
    """Fit a `level` and a coefficient for each of the `_fourier_terms`, per subreddit."""
    days_ago = date_diff(lit(day).cast("date"), utc_day("window_start"))
    history = counts.filter(col("window_start") < day_start(day)).withColumns(
        {"weight": F.pow(0.5, days_ago / _HALF_LIFE_DAYS), "size": log1p("post_count")}
    )
    # Exclude full-day feed outages instead of treating them as days with zero posts.
    day_weights = history.select("weight").distinct()
    weight_sum = day_weights.agg(F.sum("weight") * _SLOTS_PER_DAY).scalar()
    squared_weight_sum = day_weights.agg(
        F.sum(F.pow("weight", 2)) * _SLOTS_PER_DAY
    ).scalar()

    def weighted_moment(term: Column) -> Column:
        return try_divide(F.sum(col("weight") * col("size") * term), weight_sum)

    coefficients = history.groupBy("subreddit").agg(
        weighted_moment(lit(1)).alias("level"),
        weighted_moment(col("size")).alias("power"),
        *(
            (2 * weighted_moment(term)).alias(name)
            for name, term in _fourier_terms().items()
        ),
    )
    harmonic_power = {
        n: F.pow(f"cos_{n}", 2) + F.pow(f"sin_{n}", 2) for n in _DAILY_HARMONICS
    }
    residual_variance = (
        col("power") - F.pow("level", 2) - sum(harmonic_power.values()) / 2
    )
    noise_power = (
        4 * residual_variance * try_divide(squared_weight_sum, weight_sum * weight_sum)
    )
    shrinkage = {
        n: greatest(1 - try_divide(noise_power, harmonic_power[n]), lit(0.0))
        for n in _DAILY_HARMONICS
    }
    return coefficients.withColumns(
        {
            f"{name}_{n}": col(f"{name}_{n}") * shrinkage[n]
            for n in _DAILY_HARMONICS
            for name in ("cos", "sin")
        }
    )
