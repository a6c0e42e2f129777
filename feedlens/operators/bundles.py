"""Pack and unpack bundles, which store a group's ordered rows as parallel array columns.

A group may be too large for one row, so a bundle is stored as *pages* of bounded length, ordered
by `page_no`. Only `concat_pages` collects a whole bundle into a single row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    flatten,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from feedlens.functions.numbers import floor_div


def pack(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    array_cols: Mapping[str, str],
    page_size: int = 4096,
) -> DataFrame:
    """Pack the rows of each `key` into pages. `array_cols` maps input columns to array columns.

    `order_by` must be unique within a group. Rows are collected as structs before being split into
    arrays, which preserves nulls and keeps the arrays aligned. `df` is scanned twice.
    """
    indexed = (
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumn("place", monotonically_increasing_id())
    )
    paged = indexed.withColumn("page_no", floor_div(col("place"), page_size))
    return collect_pages(paged, key, array_cols)


def collect_pages(df: DataFrame, key: str, array_cols: Mapping[str, str]) -> DataFrame:
    """Aggregate `df` to one row per `key` and `page_no`, with arrays ordered by `place`."""
    items = sort_array(collect_list(struct("place", *array_cols)))
    return (
        df.groupBy(key, "page_no")
        .agg(items.alias("items"))
        .select(
            key,
            "page_no",
            *(col("items")[field].alias(name) for field, name in array_cols.items())
        )
    )


def unpack(pages: DataFrame, key: str, array_cols: Mapping[str, str]) -> DataFrame:
    """Explode pages back into the rows passed to `pack`, in no particular order."""
    return pages.select(key, inline(_zip_lists(array_cols)))


def unpack_numbered(
    pages: DataFrame, key: str, array_cols: Mapping[str, str]
) -> DataFrame:
    """Explode pages into rows with a 1-based `item_no` per key. Null keys are dropped."""
    length = size(next(iter(array_cols.values())))
    page_lengths = pages.select(key, "page_no", length.alias("length"))
    page_window = Window.partitionBy(key).orderBy("page_no")
    page_offset = F.sum("length").over(page_window) - col("length")
    return (
        pages.join(
            page_lengths.withColumn("items_before", page_offset), [key, "page_no"]
        )
        .select(
            key,
            "items_before",
            posexplode(_zip_lists(array_cols)).alias("position", "item"),
        )
        .select(
            key,
            (col("items_before") + col("position") + 1).cast("int").alias("item_no"),
            "item.*",
        )
    )


def concat_pages(pages: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Concatenate the array `columns` across pages. Each bundle must fit in a single row."""
    sorted_pages = sort_array(collect_list(struct("page_no", *columns))).alias("pages")
    flattened = (flatten(col("pages")[name]).alias(name) for name in columns)
    return pages.groupBy(key).agg(sorted_pages).select(key, *flattened)


def _zip_lists(array_cols: Mapping[str, str]) -> Column:
    return arrays_zip(*(col(name).alias(field) for field, name in array_cols.items()))
