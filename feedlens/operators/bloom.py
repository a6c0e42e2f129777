"""A Bloom filter backed by a DataFrame, so it can be built, stored and probed in parallel.

This is a split-block filter (Putze, Sanders and Singler, 2007): each id hashes to one row of four
64-bit words and sets two bits in each. At 16 ids per row it uses two bytes per id, with a false
positive rate of about 1 in 700.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_IDS_PER_BLOCK = 16
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def build_filter(ids: DataFrame, id_col: str) -> DataFrame:
    """Build a Bloom filter from a set of ids. The result is independent of row order."""
    block_count = ids.count() // _IDS_PER_BLOCK + 1
    return (
        ids.groupBy(_block_index(id_col, block_count))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(id_col).items()))
        .withColumn("block_count", lit(block_count).cast("long"))
        .sortWithinPartitions("block_no")
    )


def probe_filter(
    df: DataFrame, id_col: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add a column that is true for every id in the filter, with rare false positives."""
    first_block = blocks.select("block_count").first()
    block_count = first_block.block_count if first_block else 1
    bits_set = (
        col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(id_col).items()
    )
    return (
        df.select("*", _block_index(id_col, block_count))
        .join(blocks, "block_no", "left")
        .select(
            *df.columns, coalesce(reduce(and_, bits_set), lit(False)).alias(output_col)
        )
    )


def _block_index(id_col: str, block_count: int) -> Column:
    return pmod(xxhash64(id_col), lit(block_count)).alias("block_no")


def _bit_masks(id_col: str) -> dict[str, Column]:
    """Return an id's bit mask for each word, derived from successive 6-bit chunks of its hash."""
    id_hash = xxhash64(id_col, lit("bits"))

    def bit_mask(chunk_index: int) -> Column:
        position = shiftright(id_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
