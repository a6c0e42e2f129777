"""Null-safe set operations and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def merge_sets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs, with `is_new` set on those not in `existing`.

    Unlike a join, this deduplicates both sides map-side before a single shuffle.
    """
    flagged = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.select(*existing.columns, lit(True).alias("is_new"))
    )
    return flagged.groupBy(existing.columns).agg(bool_and("is_new").alias("is_new"))


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys have a match in `right`."""
    return left.alias("left").join(
        right.select(*keys).alias("right"), _null_safe_join_condition(keys), "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys have no match in `right`."""
    return left.alias("left").join(
        right.select(*keys).alias("right"), _null_safe_join_condition(keys), "left_anti"
    )


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two DataFrames with unique keys. `in_left` and `in_right` flag where each key occurs."""
    left = left.withColumn("in_left", lit(True)).alias("left")
    right = right.withColumn("in_right", lit(True)).alias("right")
    joined = left.join(right, _null_safe_join_condition(keys), "full_outer").select(
        *(coalesce(f"left.{key}", f"right.{key}").alias(key) for key in keys),
        *(name for name in left.columns + right.columns if name not in keys),
    )
    return joined.fillna(False, ["in_left", "in_right"])


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return reduce(
        and_, (col(f"left.{key}").eqNullSafe(col(f"right.{key}")) for key in keys)
    )
