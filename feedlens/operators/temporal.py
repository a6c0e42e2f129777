"""Matching rows by key and time without a per-key Cartesian product."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from feedlens.functions.numbers import floor_div
from feedlens.functions.times import HOUR, to_micros, period_index
from feedlens.operators.sequences import running_max, running_sum
from feedlens.operators.skew import look_up, split_by_group_size

_BLOCKS_PER_HORIZON = 2048


def time_bounds(rows: DataFrame, time: str) -> tuple[Column, Column]:
    """Return the minimum and maximum time as literals, so filters on them can be pushed down."""
    bounds = rows.agg(unix_micros(F.min(time)), unix_micros(F.max(time))).first()
    min_time, max_time = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    return min_time, max_time


def join_as_of(
    rows: DataFrame,
    row_time: str,
    readings: DataFrame,
    reading_time: str,
    key: str,
    block_length: timedelta = HOUR,
) -> DataFrame:
    """Left-join each row to its key's latest reading at or before `row_time`.

    A key must have at most one reading per timestamp. Only the distinct row timestamps are sorted
    with the readings, block by block; the rows themselves go through a single equi-join.
    """
    value_cols = [name for name in readings.columns if name not in (key, reading_time)]
    reading = struct(reading_time, *value_cols).alias("reading")
    timeline = readings.select(
        key, col(reading_time).alias(row_time), reading
    ).unionByName(rows.select(key, row_time).distinct(), allowMissingColumns=True)
    block = period_index(row_time, block_length)
    forward_filled = running_max(
        timeline, [key], row_time, block, "reading", "last_reading"
    )
    as_of_readings = forward_filled.filter(col("reading").isNull())
    return rows.join(as_of_readings, [key, row_time], "left").select(
        *rows.columns, "last_reading.*"
    )


def explode_horizon_periods(time: str, is_response: Column, reach: timedelta) -> Column:
    """Generate the `period` column required by `count_responses`.

    Each period is one horizon (`reach`) long. A request is assigned to its own period. A response
    is also assigned to the previous one, since it can fall within the horizon of requests there.
    """
    period = period_index(time, reach)
    return explode(
        when(is_response, array(period, period - 1)).otherwise(array(period))
    )


def count_responses(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    reach: timedelta,
    task_limit: int = 100_000,
) -> DataFrame:
    """For each event, count its key's responses from `time` to `time + reach`, inclusive.

    `events` must have `period` from `explode_horizon_periods` and `answers`, the number of
    responses the row represents (0 for a request). Adds `answer_count` and `first_answer_at`. The
    count is the difference of two running sums, so it costs one sort per key and period. For groups
    with more than `task_limit` events, that sort is distributed across tasks.
    """
    small_groups, large_groups = split_by_group_size(
        events, [*keys, "period"], task_limit
    )
    counted = _count_in_one_sort(small_groups, keys, time, reach)
    counted = counted.unionByName(_count_in_blocks(large_groups, keys, time, reach))
    has_response = col("answer_count") > 0
    return counted.withColumn(
        "first_answer_at", when(has_response, col("first_answer_at"))
    )


def _count_in_one_sort(
    events: DataFrame, keys: Sequence[str], time: str, reach: timedelta
) -> DataFrame:
    by_time_desc = Window.partitionBy(*keys, "period").orderBy(desc("micros"))
    at_or_after = by_time_desc.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    beyond_horizon = by_time_desc.rangeBetween(
        Window.unboundedPreceding, -to_micros(reach) - 1
    )
    count = F.sum("answers").over(at_or_after) - zeroifnull(
        F.sum("answers").over(beyond_horizon)
    )
    next_response_time = F.min(when(col("answers") > 0, col(time))).over(at_or_after)
    return (
        events.withColumn("micros", unix_micros(time))
        .withColumns({"answer_count": count, "first_answer_at": next_response_time})
        .drop("micros")
    )


def _count_in_blocks(
    events: DataFrame, keys: Sequence[str], time: str, reach: timedelta
) -> DataFrame:
    """Count responses in large groups by sorting only distinct timestamps, in descending order.

    The sort is split into blocks that each cover a fraction of the horizon.
    """
    series_keys = [*keys, "period"]
    neg_micros = col("back")
    span = to_micros(reach) + 1
    events = events.withColumn("back", -unix_micros(time))
    event_times = events.select(*series_keys, "back", "answers")
    horizon_ends = event_times.withColumns(
        {"back": neg_micros - span, "answers": lit(0)}
    )
    timeline = event_times.union(horizon_ends).groupBy(*series_keys, "back")
    timeline = timeline.agg(F.sum("answers").alias("answers"))
    block = floor_div(neg_micros, span // _BLOCKS_PER_HORIZON + 1)
    cumulative = running_sum(timeline, series_keys, "back", block, "answers")
    with_response_times = cumulative.withColumn(
        "answered", when(col("answers") > 0, neg_micros)
    )
    # Each running sum is added for events at its timestamp and subtracted for those a span earlier.
    contributions = running_max(
        with_response_times, series_keys, "back", block, "answered", "nearest"
    ).select(
        *series_keys,
        "running",
        "nearest",
        posexplode(array(neg_micros, neg_micros + span)).alias("far", "back"),
    )
    counts = contributions.groupBy(*series_keys, "back").agg(
        F.sum(col("running") * (1 - 2 * col("far"))).alias("answer_count"),
        timestamp_micros(-F.max("nearest")).alias("first_answer_at"),
    )
    return look_up(events, counts, [*series_keys, "back"]).drop("back")
