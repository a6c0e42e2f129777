"""Pack documents into training sequences so that similar documents are adjacent.

Each document's token counts are reduced to a few dimensions by a hash-based random projection.
Documents are sorted along a Hilbert curve through that space, and their token ids are concatenated
in that order and split into sequences. Only the final sequence can need padding.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from feedlens.llm import arrays
from feedlens.llm.hilbert import hilbert_keys
from feedlens.llm.ranges import partition_by_weight, lookup_by_range
from feedlens.llm.steps import (
    Batches,
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    materialise,
)
from feedlens.llm.tokens import WordwiseTokenizer, token_byte_counts

# Larger batches have a lower proportion of distinct words to encode.
_TEXT_BYTES_PER_BATCH = 16 * 2**20
_TOKENS_PER_BATCH = 2**18

# Keep each range small enough for one task to sort, regardless of corpus size.
_MAX_RANGE_TOKENS = 2**28

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, curve_key long"
)


def pack_along_curve(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    eos_id: int = 0,
    dimensions: int = 6,
    range_count: int = 4096,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk in each sequence.

    A document has `doc_tokens` token ids: its full text followed by `eos_id`. A chunk holds
    `length` of them from index `start`, as little-endian 32-bit integers in `ids`, and begins at
    `offset` in sequence `sequence_id`. `curve_key` is the document's Hilbert key; ties are broken
    by `doc_id`. The curve is partitioned into about `range_count` ranges of equal token count, or
    more for a large corpus. Ranges are sorted independently, so the work is spread over many tasks
    even if a third of all documents share one key.

    Null or empty text yields only `eos_id`. Duplicate rows and rows with a null id are packed like
    any others, and empty input returns no rows. `tokenizer_file` is read only on the driver.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 31:
        raise ValueError(
            "Sequences need a positive length, and the curve 1 to 31 dimensions."
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_bytes = token_byte_counts(tokenizer_json)
    # Store and shuffle token ids in the smallest dtype that fits the vocabulary.
    id_dtype = np.min_scalar_type(max(len(token_bytes) - 1, eos_id)).newbyteorder("<")

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = WordwiseTokenizer(tokenizer_json, token_bytes)
        for batch in split_batches(batches, "text", size=_TEXT_BYTES_PER_BATCH):
            all_ids, offsets = tokenizer.encode(batch["text"], id_dtype)
            all_counts = np.diff(offsets)
            for row_slice in arrays.slice_by_budget(all_counts + 1, _TOKENS_PER_BATCH):
                ids = all_ids[offsets[row_slice.start] : offsets[row_slice.stop]]
                counts = all_counts[row_slice]
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id)
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "key": curve_keys(ids, counts, dimensions),
                    "weight": counts + 1,
                    "ids": arrays.to_binary_array(
                        ids_with_eos, arrays.lengths_to_offsets(counts + 1)
                    ),
                }

    def split_into_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "ids"):
            ids, offsets = arrays.from_binary_array(batch["ids"], id_dtype)
            doc_starts = batch["position"].to_numpy()
            counts = np.diff(offsets)
            first_sequence = doc_starts // sequence_length
            chunk_counts = (
                (doc_starts + counts - 1) // sequence_length - first_sequence + 1
            )
            doc_idx = arrays.parent_indices(chunk_counts)
            sequence_ids = arrays.spans(first_sequence, chunk_counts)
            chunk_starts = np.maximum(
                sequence_ids * sequence_length, doc_starts[doc_idx]
            )
            chunk_ends = np.minimum(
                (sequence_ids + 1) * sequence_length, (doc_starts + counts)[doc_idx]
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": chunk_starts - doc_starts[doc_idx],
                "length": chunk_ends - chunk_starts,
                "ids": arrays.to_binary_array(
                    ids.astype("<u4"),
                    arrays.lengths_to_offsets(chunk_ends - chunk_starts),
                ),
                "doc_tokens": counts[doc_idx],
                "sequence_id": sequence_ids,
                "offset": chunk_starts % sequence_length,
                "curve_key": batch["key"].take(doc_idx),
            }

    schema = "doc_id long, key long, weight long, ids binary"
    encoded = materialise(
        map_batches(select_id_and_text(docs), encode_batches, schema), large=True
    )
    return map_batches(
        _with_token_positions(encoded, range_count), split_into_chunks, _PIECE_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        concatenated_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def curve_keys(ids: np.ndarray, counts: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute Hilbert keys from flattened token `ids` and per-document token `counts`.

    A document's vector holds the square roots of its relative token frequencies, so it has unit
    norm. The bits of a token's hash determine its sign in each projected dimension.
    """
    doc_token_keys, frequencies = np.unique(
        arrays.parent_indices(counts) << 32 | ids, return_counts=True
    )
    doc_idx = doc_token_keys >> 32
    hashes = arrays.mix64(doc_token_keys & 0xFFFFFFFF).view(np.int64)
    weights = np.sqrt(frequencies / counts[doc_idx])
    signs = (2 * (hashes >> axis & 1) - 1 for axis in range(dimensions))
    points = np.stack(
        [np.bincount(doc_idx, weights * sign, len(counts)) for sign in signs], axis=1
    )
    bits = min(62 // dimensions, 16)
    # Coordinates are approximately standard normal, so this spreads them evenly over the grid.
    cells = (np.tanh(0.85 * points) + 1) / 2 * (2**bits - 1)
    return hilbert_keys(cells.astype(np.int64), bits)


def _with_token_positions(encoded: DataFrame, range_count: int) -> DataFrame:
    """Add each document's `position`: the number of tokens before it on the curve."""
    df = encoded.withColumn("tie", coalesce("doc_id", lit(0)))
    ranges = partition_by_weight(df, range_count, _MAX_RANGE_TOKENS)
    range_window = Window.partitionBy("range_no").orderBy("key", "tie", "doc_id", "ids")
    running_total = F.sum("weight").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    position = lookup_by_range(ranges.weights_before()) + running_total - col("weight")
    return ranges.rows.select("doc_id", "key", "ids", position.alias("position"))
