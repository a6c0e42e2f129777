"""Exact integer arithmetic and mergeable score aggregates."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expm1,
    lit,
    log1p,
    pmod,
    signum,
    sqrt,
    try_divide,
)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive integer without converting to double."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def score_partial_aggregates() -> list[Column]:
    """Return the sum and count of `score`, which can be merged across groups to compute a mean."""
    return [F.sum("score").alias("score_sum"), F.count("score").alias("score_count")]


def merged_average(window: WindowSpec | None = None) -> Column:
    """Compute the mean score from `score_partial_aggregates` rows, per group or over a window."""
    total = F.sum("score_sum")
    count = F.sum("score_count")
    if window is not None:
        total = total.over(window)
        count = count.over(window)
    return try_divide(total, count)


def power_sums(value_col: str, weight_col: str) -> tuple[Column, Column, Column]:
    """Return the exact count, sum and sum of squares of an integer histogram."""
    value = col(value_col).cast("decimal(38,0)")
    return (
        F.sum(weight_col),
        F.sum(value * col(weight_col)),
        F.sum(value * value * col(weight_col)),
    )


def histogram_stddev(value_col: str, weight_col: str) -> Column:
    """Return the sample standard deviation of an integer histogram, or null for one observation.

    The sum of squares is centred on the integer part of the mean before casting to double, so large
    values with low variance lose no precision.
    """
    count, total, sum_squares = power_sums(value_col, weight_col)
    int_mean = call_function("div", total, count).cast("decimal(38,0)")
    remainder = total - int_mean * count
    sum_sq_deviations = (sum_squares - int_mean * (total + remainder)).cast(
        "double"
    ) - F.pow(remainder, 2) / count
    return sqrt(try_divide(sum_sq_deviations, count - 1))


def signed_log(value: Column | str) -> Column:
    """Return sign(x) * ln(1 + |x|), a log transform for heavy-tailed values that may be <= 0."""
    number = (col(value) if isinstance(value, str) else value).cast("double")
    return signum(number) * log1p(F.abs(number))


def signed_exp(value: Column) -> Column:
    """Invert `signed_log`."""
    return signum(value) * expm1(F.abs(value))
