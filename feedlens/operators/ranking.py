"""Per-group deduplication, top-N selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from feedlens.operators.skew import look_up
from feedlens.session import materialize

# Up to this threshold, Spark applies the per-group limit in each task before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
_NUM_SALTS = 256


def earliest_per_key(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the earliest row for each key. Rows tied on `time` must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in keys]
    first = min_by(struct(*value_cols), time).alias("first")
    return df.groupBy(*keys).agg(first).select(*keys, "first.*")


def latest_per_key(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the latest row for each key. Rows tied on `time` must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in keys]
    last = max_by(struct(*value_cols), time).alias("last")
    return df.groupBy(*keys).agg(last).select(*keys, "last.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_as: str | None = "rank_no",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column `rank_as`.

    Each group is first limited per partition or salt, so only those top rows reach a single task.
    """
    rank_col = rank_as or "rank_in_group"

    def take_top_rows(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = take_top_rows(df, *keys, pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
    top_rows = take_top_rows(df, *keys)
    return top_rows if rank_as else top_rows.drop(rank_col)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, like `row_number`, but with a distributed sort.

    Rows are split into range partitions of about equal size. A row's number is its position among
    its group's rows in that partition, plus the group's row count in earlier partitions.
    """
    sort_order = [*keys, *order_by]
    partitioned = df.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order)
    position_cols = {
        "range_no": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    indexed = materialize(partitioned.withColumns(position_cols))
    range_keys = [*keys, "range_no"]
    row_count = count("*")
    rows_before = (
        F.sum(row_count).over(Window.partitionBy(struct(*keys)).orderBy("range_no"))
        - row_count
    )
    offsets = indexed.groupBy(range_keys).agg(
        (rows_before - F.min("place")).alias("shift")
    )
    return look_up(indexed, offsets, range_keys).select(
        *df.columns, (col("place") + col("shift") + 1).alias(name)
    )


def rank_by_count(counts: DataFrame, key: str, count_col: str, name: str) -> DataFrame:
    """Rank rows within each non-null `key` by descending count; ties share a rank.

    Only distinct counts are sorted, and counts summing to n have under sqrt(2n) distinct values.
    """
    num_tied = count("*")
    rows_before = (
        F.sum(num_tied).over(Window.partitionBy(key).orderBy(desc(count_col)))
        - num_tied
    )
    ranks = counts.groupBy(key, count_col).agg(
        (rows_before + 1).cast("int").alias(name)
    )
    return counts.join(ranks, [key, count_col])
