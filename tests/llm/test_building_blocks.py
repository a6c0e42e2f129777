"""Test tokenization, counting, connected components and range partitioning against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from feedlens.llm import arrays
from feedlens.llm.classes import find_components
from feedlens.llm.ranges import partition_by_weight
from feedlens.llm.steps import (
    split_batches,
    compute_log_counts,
    select_id_and_text,
    materialise,
)
from feedlens.llm.words import split_words, word_alphabet
from tests.llm.corpora import tokenize_text


def test_word_hashes_match_iff_words_match():
    texts = ["Ab ba, AB!a_b", None, "", "ab", "c", "Été été 12 x12 ... 日本語"]
    words = split_words(pa.array(["skipped", *texts])[1:], word_alphabet())
    expected = [word for text in texts for word in tokenize_text(text)]
    assert words.counts.tolist() == [len(tokenize_text(text)) for text in texts]
    pairs = set(zip(expected, words.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes().tolist()))


def test_empty_segments_sum_to_zero_at_any_position():
    offsets = arrays.lengths_to_offsets(np.array([0, 2, 0, 0, 1, 0]))
    assert arrays.segment_sums(np.array([1, 2, 4]), offsets).tolist() == [
        0,
        3,
        0,
        0,
        4,
        0,
    ]


def test_split_batches_limits_chunk_size_and_preserves_rows():
    texts = ["a" * size for size in (10, 5000, 300, 300, 300, 0)] + [None]
    batches = [pa.record_batch({"text": texts})]
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches(batches, "text", size=800)
    ]
    assert sum(chunks, []) == texts
    assert [len(chunk) for chunk in chunks] == [1, 1, 2, 3]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )
    assert select_id_and_text(docs_df).first().text == "a\ufffdb"


def test_log_counts_aggregate_across_partitions(spark):
    log_counts = compute_log_counts(
        spark.range(20_000, numPartitions=5),
        lambda batches: (batch["id"].to_numpy() ** 2 % 4096 for batch in batches),
        bits=12,
    )
    counts = np.bincount(np.arange(20_000) ** 2 % 4096, minlength=4096)
    assert log_counts.tolist() == np.floor(4 * np.log2(1 + counts)).tolist()


@pytest.mark.parametrize("links_per_task", [20, 100_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (700, 701),
    ] * 2
    edges_df = materialise(
        spark.createDataFrame(edges, "a long, b long").repartition(7)
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([500, *range(300, 400)], 300)
    assert dict(find_components(edges_df, links_per_task).collect()) == expected | {
        700: 700,
        701: 700,
    }


def test_skewed_key_is_split_across_ranges(spark):
    key = when(col("id") % 3 == 0, 7).otherwise(xxhash64("id"))
    weight = (1 + pmod(F.hash("id"), lit(9))).cast("long")
    df = spark.range(30_000).select(key, "id", weight).toDF("key", "tie", "weight")
    ranges = partition_by_weight(df, 100)
    sorted_rows = sorted(ranges.rows.collect())

    assert [row.range_no for row in sorted_rows] == sorted(
        row.range_no for row in sorted_rows
    )
    weights = Counter()
    for row in sorted_rows:
        weights[row.range_no] += row.weight
    assert [
        weights[range_no] for range_no in range(len(ranges.weights))
    ] == ranges.weights
    assert max(ranges.weights) <= 2 * weights.total() / 100 + 9


def test_rows_with_identical_sort_keys_are_split_across_dedicated_ranges(spark):
    input_rows = [(1, 1, 5)] * 500 + [(1, 2, 1), (0, 0, 1)]
    ranges = partition_by_weight(
        spark.createDataFrame(input_rows, ["key", "tie", "weight"]), 10
    )
    first, *duplicates, last = sorted_rows = sorted(ranges.rows.collect())
    assert [row[:3] for row in sorted_rows] == sorted(input_rows)
    assert all(first.range_no < row.range_no < last.range_no for row in duplicates)
    assert Counter(row.range_no for row in sorted_rows) == Counter(
        dict(enumerate(ranges.row_counts))
    )
    assert max(ranges.row_counts) <= 100


@pytest.mark.parametrize("size", [2000, 20_000])
def test_range_weight_stays_bounded_as_row_count_grows(spark, size):
    df = spark.range(size).selectExpr(
        "xxhash64(id) AS key", "id AS tie", "1L AS weight"
    )
    ranges = partition_by_weight(df, 4, max_share=100)
    assert sum(ranges.weights) == size and max(ranges.weights) <= 201
