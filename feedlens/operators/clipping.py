"""Iterative sigma clipping of integers using exact arithmetic.

Each pass keeps an interval around the mean, so all passes can run on a group's histogram. Small
histograms are clipped within a single task. Larger ones go through distributed passes until they
fit in a task or converge.
"""

import sys
from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from feedlens.functions.numbers import power_sums
from feedlens.operators.percentiles import build_histogram
from feedlens.operators.sets import union_all
from feedlens.session import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = (
    "removed long, passes int, kept_count long, kept_average double, kept_max int"
)


def sigma_clip(
    df: DataFrame, key: str, value_col: str, sigmas: int = 3, task_limit: int = 200_000
) -> DataFrame:
    """Iteratively remove outliers from each group until a pass finds none.

    An outlier is more than `sigmas` population standard deviations from the mean of the remaining
    values. Returns the key, `value_count`, `kept_count`, `passes` (those that removed values),
    `kept_average` and `kept_max`. No task holds more than `task_limit` histogram bins per group.
    """
    histogram = materialize(
        build_histogram(df, [key], value_col).select(
            struct(key).alias("group"),
            col(value_col).alias("value"),
            "copies",
            lit(0).alias("passes"),
            lit(None).cast("long").alias("value_count"),
        )
    )
    results = []
    while not (
        large_groups := _summarise_large_groups(histogram, sigmas, task_limit)
    ).isEmpty():
        large_groups = materialize(large_groups)
        results.append(
            _clip_in_task(histogram.join(large_groups, "group", "left_anti"), sigmas)
        )
        results.append(large_groups.where("settled").drop("settled", "keep"))
        histogram = materialize(
            _apply_clip_pass(histogram, large_groups.where(~col("settled")))
        )
    results.append(_clip_in_task(histogram, sigmas))
    return union_all(results).select("group.*", "*").drop("group")


def compute_clip_bounds(
    count: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the smallest and largest integers within `sigmas` standard deviations of the mean."""
    scaled_margin = isqrt(sigmas**2 * (count * sum_squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def clip_histogram(values: list[int], frequencies: list[int], sigmas: int) -> tuple:
    """Clip an ascending histogram to convergence and return the fields of `_RESULT_SCHEMA`."""
    prefix_sums = [
        list(
            accumulate(
                (n * value**power for value, n in zip(values, frequencies)), initial=0
            )
        )
        for power in range(3)
    ]
    start, end, passes = 0, len(values), 0
    while True:
        count, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        low, high = compute_clip_bounds(count, total, sum_squares, sigmas)
        if low <= values[start] and values[end - 1] <= high:
            return (
                sum(frequencies) - count,
                passes,
                count,
                total / count,
                values[end - 1],
            )
        start, end = bisect_left(values, low, start, end), bisect_right(
            values, high, start, end
        )
        passes += 1


def _summarise_large_groups(
    histogram: DataFrame, sigmas: int, task_limit: int
) -> DataFrame:
    """Return statistics and the next clip bounds for groups with more than `task_limit` bins."""

    @pandas_udf("low long, high long")
    def bounds_udf(
        counts: pd.Series, totals: pd.Series, sum_squares: pd.Series
    ) -> pd.DataFrame:
        group_sums = zip(counts, totals, sum_squares)
        bounds = [compute_clip_bounds(*map(int, sums), sigmas) for sums in group_sums]
        return pd.DataFrame(bounds)

    sums = power_sums("value", "copies")
    return (
        histogram.groupBy("group")
        .agg(
            F.count("*").alias("length"),
            *(
                total.alias(name)
                for total, name in zip(sums, ("kept_count", "total", "squares"))
            ),
            F.min("value").alias("kept_min"),
            F.max("value").alias("kept_max"),
            F.max("passes").alias("passes"),
            F.max("value_count").alias("value_count"),
        )
        .where(col("length") > task_limit)
        .withColumn("keep", bounds_udf("kept_count", "total", "squares"))
        .select(
            "group",
            coalesce("value_count", "kept_count").alias("value_count"),
            "kept_count",
            "passes",
            (col("total").cast("double") / col("kept_count")).alias("kept_average"),
            "kept_max",
            "keep",
            expr("keep.low <= kept_min AND kept_max <= keep.high").alias("settled"),
        )
    )


def _apply_clip_pass(histogram: DataFrame, groups: DataFrame) -> DataFrame:
    """Apply one distributed clipping pass to the given groups."""
    return (
        histogram.select("group", "value", "copies")
        .join(groups, "group")
        .where(col("value").between(col("keep.low"), col("keep.high")))
        .select(
            "group",
            "value",
            "copies",
            (col("passes") + 1).alias("passes"),
            "value_count",
        )
    )


def _clip_in_task(histogram: DataFrame, sigmas: int) -> DataFrame:
    @pandas_udf(_RESULT_SCHEMA)
    def clip_udf(values: pd.Series, frequencies: pd.Series) -> pd.DataFrame:
        histograms = zip(values, frequencies)
        return pd.DataFrame(
            [clip_histogram(v.tolist(), n.tolist(), sigmas) for v, n in histograms]
        )

    return (
        histogram.groupBy("group", "passes", "value_count")
        .agg(sort_array(collect_list(struct("value", "copies"))).alias("cells"))
        .withColumn("clipped", clip_udf("cells.value", "cells.copies"))
        .select(
            "group",
            expr(
                "coalesce(value_count, clipped.removed + clipped.kept_count) AS value_count"
            ),
            "clipped.kept_count",
            (col("passes") + col("clipped.passes")).alias("passes"),
            "clipped.kept_average",
            "clipped.kept_max",
        )
    )
