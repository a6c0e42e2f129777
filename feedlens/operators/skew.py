"""Data skew handling, to keep the rows of a hot key from landing in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from feedlens.operators.sets import semi_join, anti_join
from feedlens.session import materialize


def look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with an aggregate that has one row per key. The join is null-safe.

    Spark splits a skewed partition only if both sides were shuffled for the join itself, but would
    normally reuse the aggregate's shuffle. Joining on a struct of the keys prevents that reuse.
    """
    join_key = struct(*keys).alias("join_key")
    joined = df.select("*", join_key).join(
        lookup.select("*", join_key).drop(*keys), "join_key", how
    )
    return joined.drop("join_key")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the groups with at most `limit` rows and the groups with more."""
    hot_keys = materialize(df.groupBy(*keys).count().filter(col("count") > limit))
    if hot_keys.isEmpty():
        return df, df.limit(0)
    return anti_join(df, hot_keys, keys), semi_join(df, hot_keys, keys)
