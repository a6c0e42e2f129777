"""Exact integer percentiles, computed from a histogram to avoid sorting all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from feedlens.operators.sequences import running_sum

# No task sorts more than 2 ** 16 distinct values of one group.
_BLOCK_BITS = 16


def build_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count the occurrences of each non-null value per group, as `copies`."""
    non_null = df.filter(col(value).isNotNull())
    return non_null.groupBy(*keys, value).agg(count("*").alias("copies"))


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the cumulative count (`running`) and group `total` to a `build_histogram` result."""
    return running_sum(histogram, keys, value, shiftright(value, _BLOCK_BITS), "copies")


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    return with_cumulative_counts(build_histogram(df, keys, value), keys, value)


def percentile(value: Column | str, percent: int) -> Column:
    """Return the nearest-rank percentile: the value at position ceil(percent * n / 100).

    Use as an aggregate over each group of a `build_cumulative_histogram` result.
    """
    value = col(value) if isinstance(value, str) else value
    return F.min(when(col("running") * 100 >= col("total") * percent, value))
