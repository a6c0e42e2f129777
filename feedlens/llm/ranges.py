"""Weight-balanced range partitioning with sampled boundaries, using only Spark built-in functions.

Rows are ordered by two long columns, `key` and then `tie`, and have a positive long `weight`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil, inf

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from feedlens.llm.steps import materialise

_LEAST, _GREATEST = -(2**63), 2**63 - 1

# Keys sampled per range. With 8, about 1% of ranges end up oversized.
_SAMPLES_PER_RANGE = 8
# A range is oversized if it exceeds this multiple of the target weight.
_MAX_SKEW_FACTOR = 2

RangeBoundary = tuple[int, int]


@dataclass(frozen=True)
class RangePartitions:
    """The `rows` with a zero-based `range_no`, plus each range's exact weight and row count."""

    rows: DataFrame
    weights: Sequence[int]
    row_counts: Sequence[int]

    def weights_before(self) -> list[int]:
        return [0, *accumulate(self.weights)][:-1]


def lookup_by_range(values: Sequence[int]) -> Column:
    """Look up `values[range_no]` for each row."""
    return _long_array_literal(values)[col("range_no")]


def partition_by_weight(
    df: DataFrame,
    range_count: int,
    max_share: float = inf,
    keys_df: DataFrame | None = None,
) -> RangePartitions:
    """Partition rows into about `range_count` ranges of roughly equal weight.

    More ranges are used if the target weight per range would exceed `max_share`.

    Keys are sampled with probability proportional to weight, and their quantiles become the
    boundaries. Exact range weights are then computed, and ranges over twice the target are
    resampled and split. Rows with the same key are separated only when their range is oversized:
    by `tie`, then randomly if that is equal too. The driver collects about 8 keys per range.

    The search scans `key`, `tie` and `weight` several times. Unless `df` is materialised, pass a
    materialised copy of these columns as `keys_df`.
    """
    keys_df = df if keys_df is None else keys_df
    total_weight = keys_df.agg(F.sum("weight")).first()[0] or 0
    target_weight = max(min(total_weight / range_count, max_share), 1)
    boundaries, loads = _find_boundaries(keys_df, target_weight)
    partitioned_df = _with_range_no(df, boundaries)
    split_counts = [1] * len(boundaries)
    for range_no in _find_oversized_ranges(loads, target_weight):
        split_counts[range_no] = ceil(loads[range_no].weight / target_weight)
    if max(split_counts) > 1:
        # Materialise so the range loads and all downstream reads see the same random assignment.
        partitioned_df = materialise(
            _split_ranges(partitioned_df, split_counts), large=True
        )
        loads = _compute_range_loads(partitioned_df)
    range_numbers = range(sum(split_counts))
    weights = [loads[n].weight if n in loads else 0 for n in range_numbers]
    return RangePartitions(
        partitioned_df,
        weights,
        [loads[n].rows if n in loads else 0 for n in range_numbers],
    )


def _find_boundaries(
    df: DataFrame, target_weight: float
) -> tuple[list[RangeBoundary], dict[int, Row]]:
    """Return boundaries and range loads such that any oversized range has a single sort key."""
    boundaries, remaining_df, seed = [(_LEAST, _LEAST)], df, 0
    while True:
        new_boundaries = _estimate_boundaries(remaining_df, target_weight, seed)
        if seed == 0:
            new_boundaries = {(key, _LEAST) for key, _ in new_boundaries}
        boundaries = sorted({*boundaries, *new_boundaries})
        partitioned_df = _with_range_no(df, boundaries)
        loads = _compute_range_loads(partitioned_df)
        splittable = {
            range_no
            for range_no in _find_oversized_ranges(loads, target_weight)
            if loads[range_no].parts
        }
        if not splittable:
            return boundaries, loads
        remaining_df = partitioned_df.filter(
            lookup_by_range([int(n in splittable) for n in range(len(boundaries))]) == 1
        )
        seed += 1


def _find_oversized_ranges(loads: dict[int, Row], target_weight: float) -> list[int]:
    return [
        range_no
        for range_no, load in loads.items()
        if load.rest > _MAX_SKEW_FACTOR * target_weight
    ]


def _split_ranges(partitioned_df: DataFrame, split_counts: Sequence[int]) -> DataFrame:
    """Salt each range's rows across `split_counts[range_no]` new ranges."""
    salt = pmod(xxhash64(monotonically_increasing_id()), lookup_by_range(split_counts))
    return partitioned_df.withColumn(
        "range_no", (lookup_by_range([0, *accumulate(split_counts)]) + salt).cast("int")
    )


def _estimate_boundaries(
    df: DataFrame, target_weight: float, seed: int
) -> set[RangeBoundary]:
    """Estimate a boundary every `target_weight` from a sample, isolating any heavier sort key."""
    weight_per_sample = target_weight / _SAMPLES_PER_RANGE
    random_value = shiftrightunsigned(xxhash64("key", "tie", lit(seed)), 11) / 2.0**53
    if seed:
        # Sample duplicates as one row, or low-weight ones could keep a range oversized forever.
        df = df.groupBy("key", "tie").agg(F.sum("weight").alias("weight"))
    sampled_df = df.filter(random_value * weight_per_sample < col("weight"))
    key_weights_df = sampled_df.groupBy("key", "tie").agg(
        F.sum(greatest("weight", lit(weight_per_sample)))
    )
    boundaries, range_weight = set(), 0.0
    for key, tie, weight in sorted(key_weights_df.collect()):
        if range_weight + weight > target_weight:
            boundaries.add((key, tie))
            range_weight = 0.0
        range_weight += weight
        if weight > target_weight:
            boundaries.add((key, min(tie + 1, _GREATEST)))
    return boundaries


def _compute_range_loads(partitioned_df: DataFrame) -> dict[int, Row]:
    """Collect load statistics for each range.

    `weight` is the total weight, `rows` the row count, `rest` the weight excluding the heaviest
    row, and `parts` whether the range has more than one distinct sort key.
    """
    loads = partitioned_df.groupBy("range_no").agg(
        F.sum("weight").alias("weight"),
        count("*").alias("rows"),
        (F.sum("weight") - F.max("weight")).alias("rest"),
        ((F.min("key") < F.max("key")) | (F.min("tie") < F.max("tie"))).alias("parts"),
    )
    return {load.range_no: load for load in loads.collect()}


def _with_range_no(df: DataFrame, boundaries: Sequence[RangeBoundary]) -> DataFrame:
    """Add `range_no` by binary search for the last boundary at or before each row."""
    keys, ties = (_long_array_literal(values) for values in zip(*boundaries))

    def advance(index: Column, stride: Column) -> Column:
        key = get(keys, index + stride)
        tie = get(ties, index + stride)
        can_advance = (key < col("key")) | ((key == col("key")) & (tie <= col("tie")))
        return when(can_advance, index + stride).otherwise(index)

    strides = [2**bit for bit in reversed(range(len(boundaries).bit_length()))]
    return df.withColumn("range_no", aggregate(lit(strides), lit(0), advance))


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array from one string literal to avoid passing values to Spark one by one."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
