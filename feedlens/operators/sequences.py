"""Order-dependent operators for series that are too long for one task.

A window function processes a whole series in a single task. These operators split each series into
*blocks* by a non-null integer that is non-decreasing in the sort order, such as a timestamp's hour.
Rows are sorted only within their block, and one summary row per block carries state across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    size,
    struct,
)

_BLOCK_KEY = ["block", "series"]
_RUN_COLUMNS = ["run_no", "first_at", "last_at", "readings", "next_at", "previous"]


def range_bucket_id(rows: DataFrame, order_by: Column, num_buckets: int) -> Column:
    """Return a 0-based ID for up to `num_buckets` ranges with about equal row counts.

    The ranges are approximate quantiles of `order_by`, which must be a long column.
    """
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    (splits,) = (
        rows.agg(percentile_approx(order_by, quantiles, 10 * num_buckets)).first()
        if quantiles
        else [[]]
    )
    bounds = lit(sorted(set(splits or []))).cast("array<long>")
    return size(F.filter(bounds, lambda bound: bound < order_by))


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of `value` within each series, including the current row."""
    blocked = _in_blocks(rows, keys, block)
    earlier_blocks = _cross_block_window().rowsBetween(Window.unboundedPreceding, -1)
    prefix_max = blocked.groupBy(_BLOCK_KEY).agg(
        F.max(F.max(value)).over(earlier_blocks).alias("carried")
    )
    return (
        blocked.withColumn(
            "in_block", F.max(value).over(_within_block_window(order_by))
        )
        .join(prefix_max, _BLOCK_KEY)
        .select(*rows.columns, greatest("carried", "in_block").alias(name))
    )


def running_sum(
    rows: DataFrame, keys: Sequence[str], order_by: str, block: Column, value: str
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `value`, and the `total` of each series."""
    blocked = _in_blocks(rows, keys, block)
    block_sum = F.sum(value)
    prefix_sums = blocked.groupBy(_BLOCK_KEY).agg(
        (F.sum(block_sum).over(_cross_block_window()) - block_sum).alias("carried"),
        F.sum(block_sum).over(Window.partitionBy("series")).alias("total"),
    )
    return (
        blocked.withColumn(
            "in_block", F.sum(value).over(_within_block_window(order_by))
        )
        .join(prefix_sums, _BLOCK_KEY)
        .select(
            *rows.columns, (col("carried") + col("in_block")).alias("running"), "total"
        )
    )


def consecutive_pairs(
    rows: DataFrame, keys: Sequence[str], order_by: str, block: Column
) -> DataFrame:
    """Return each pair of consecutive rows in a series as its keys, `before` and `after`."""
    blocked = _in_blocks(rows, keys, block)
    row = struct(*(name for name in rows.columns if name not in keys))
    within_block_pairs = blocked.select(
        *keys,
        lag(row).over(_within_block_window(order_by)).alias("before"),
        row.alias("after")
    )
    cross_block_pairs = consecutive_pairs_across_blocks(rows, keys, order_by, block)
    return within_block_pairs.filter(col("before").isNotNull()).unionByName(
        cross_block_pairs
    )


def consecutive_pairs_across_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: str, block: Column
) -> DataFrame:
    """Return the `consecutive_pairs` that cross a block boundary, without sorting input rows."""
    value_cols = [name for name in rows.columns if name not in keys]
    first = struct(*(min_by(name, order_by).alias(name) for name in value_cols))
    last = struct(*(max_by(name, order_by).alias(name) for name in value_cols))
    return (
        _in_blocks(rows, keys, block)
        .groupBy(_BLOCK_KEY)
        .agg(
            lag(last).over(_cross_block_window()).alias("before"), first.alias("after")
        )
        .filter(col("before").isNotNull())
        .select("series.*", "before", "after")
    )


def collapse_runs(
    readings: DataFrame, keys: Sequence[str], time: str, values: Sequence[str]
) -> DataFrame:
    """Collapse consecutive readings with equal `values` (null-safe) into one row per run.

    Each series must have at most one reading per timestamp, and is sorted in one task. Besides the
    keys and values, the result has `run_no` (from 1), `first_at`, `last_at`, `readings`, `next_at`
    (the start of the next run) and `previous` (a struct of the previous run's values).
    """
    series_window = Window.partitionBy(*keys)
    value = struct(*values)
    by_time = series_window.orderBy(time)
    by_run = series_window.orderBy("run_no")
    return (
        readings.withColumn("opens_run", ~value.eqNullSafe(lag(value).over(by_time)))
        .withColumn("run_no", count_if("opens_run").over(by_time))
        .groupBy(*keys, *values, "run_no")
        .agg(
            F.min(time).alias("first_at"),
            F.max(time).alias("last_at"),
            count("*").alias("readings"),
            lead(F.min(time)).over(by_run).alias("next_at"),
            lag(value).over(by_run).alias("previous"),
        )
    )


def collapse_long_runs(
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    block: Column,
) -> DataFrame:
    """Collapse runs like `collapse_runs`, but block by block to support series of any length."""
    within_block = _within_block_window(time)
    with_changes = (
        _in_blocks(readings, keys, block)
        .select(*_BLOCK_KEY, time, struct(*values).alias("value"))
        .withColumn("before", lag("value").over(within_block))
        .withColumn("next_at", lead(time).over(within_block))
        .withColumn(
            "changes", count_if(col("before") != col("value")).over(within_block)
        )
    )

    across_blocks = _cross_block_window()
    is_run_start = (~col("carried").eqNullSafe(col("first_value"))).cast("long")
    cumulative_runs = F.sum(is_run_start + col("block_changes")).over(across_blocks)
    block_summaries = (
        with_changes.groupBy(_BLOCK_KEY)
        .agg(
            min_by("value", time).alias("first_value"),
            F.max("changes").alias("block_changes"),
            lag(max_by("value", time)).over(across_blocks).alias("carried"),
            lead(F.min(time)).over(across_blocks).alias("next_block_at"),
        )
        .withColumn("first_run", cumulative_runs - col("block_changes"))
    )

    return (
        with_changes.join(block_summaries, _BLOCK_KEY)
        .groupBy("series", (col("first_run") + col("changes")).alias("run_no"), "value")
        .agg(
            F.min(time).alias("first_at"),
            F.max(time).alias("last_at"),
            count("*").alias("readings"),
            max_by(coalesce("next_at", "next_block_at"), time).alias("next_at"),
            min_by(coalesce("before", "carried"), time).alias("previous"),
        )
        .select("series.*", "value.*", *_RUN_COLUMNS)
    )


def _in_blocks(rows: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Add `series` and `block`. Keys are wrapped in a struct to make joins on them null-safe.

    If `block` were nullable, Spark would filter one side of each join and compute `rows` twice.
    """
    return rows.withColumns({"series": struct(*keys), "block": coalesce(block, lit(0))})


def _within_block_window(order_by: str) -> WindowSpec:
    return Window.partitionBy(_BLOCK_KEY).orderBy(order_by)


def _cross_block_window() -> WindowSpec:
    return Window.partitionBy("series").orderBy("block")
