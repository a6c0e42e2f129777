"""Shards of nearly equal size in bytes, cut at sampled splitters. Built-in functions only."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, octet_length, row_number, xxhash64

from feedlens.llm.ranges import RangePartitions, partition_by_weight, lookup_by_range
from feedlens.llm.steps import materialise

# What a record takes beside its text: its id.
RECORD_OVERHEAD = 8

# However large the shards are, a range stays small enough for one task to sort.
_MAX_RANGE_BYTES = 2**30


def assign_shards(
    docs: DataFrame, shards: int, ranges_per_shard: int = 256
) -> DataFrame:
    """One row per document: `doc_id`, `text`, its `size`, its `shard` and its `slot` there from 0.

    Documents are ordered by a hash of their text, which mixes the sources and puts equal texts
    side by side, and then by id. That order is cut into small ranges of equal size, and each shard
    takes consecutive ranges. A shard misses its share by at most `2 / ranges_per_shard` of it plus
    one document. Equal texts are parted only if they overfill a range. A task sorts one range.

    A null text has no bytes. A null id sorts as 0. Repeated rows each get a slot, and are parted
    like other equal texts. With too few documents some shards stay empty, and an empty table gives
    no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text = col("text").cast("string")
    records = docs.select(
        col("doc_id").cast("long"),
        text,
        xxhash64(text).alias("key"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("tie"),
        (coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD).alias(
            "weight"
        ),
    )
    places = materialise(records.drop("doc_id", "text"))
    ranges = partition_by_weight(
        records, shards * ranges_per_shard, _MAX_RANGE_BYTES, places
    )
    shard_of_range, first_slots = _assign_ranges_to_shards(ranges, shards)
    in_range = Window.partitionBy("range_no").orderBy("key", "tie", "doc_id")
    return ranges.rows.select(
        "doc_id",
        "text",
        col("weight").alias("size"),
        lookup_by_range(shard_of_range).cast("int").alias("shard"),
        (lookup_by_range(first_slots) + row_number().over(in_range) - 1).alias("slot"),
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` to a new folder, with a Parquet folder per shard.

    A shard may have many files. Read in order of name, they give its documents in order of slot.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(folder, partitionBy="shard")


def _assign_ranges_to_shards(
    ranges: RangePartitions, shards: int
) -> tuple[list[int], list[int]]:
    """Give each range to the shard in which its middle byte lies, and find its first slot."""
    total = max(sum(ranges.weights), 1)
    shard_of_range = []
    first_slots = []
    filled = Counter()
    for before, weight, rows in zip(
        ranges.weights_before(), ranges.weights, ranges.row_counts
    ):
        shard = min((2 * before + weight) * shards // (2 * total), shards - 1)
        shard_of_range.append(shard)
        first_slots.append(filled[shard])
        filled[shard] += rows
    return shard_of_range, first_slots
