"""Tests that sharding assigns each row exactly once, with contiguous slots and balanced sizes."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedlens.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def collect_and_validate_shards(sharded_df, expected_rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: row.slot):
        assert row.size == len((row.text or "").encode()) + 8
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert Counter(row[:2] for shard in shards.values() for row in shard) == Counter(
        expected_rows
    )
    return shards


def test_shard_sizes_are_balanced_with_many_duplicate_texts(spark):
    rng = random.Random(0)
    texts = [f"{n} " + "é" * int(rng.expovariate(1 / 100)) for n in range(8000)]
    rows = list(enumerate(texts + ["copy " * 40] * 4000))
    shards = collect_and_validate_shards(
        assign_shards(make_documents_df(spark, rows), 12), rows
    )
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(12)]
    assert max(sizes) < 1.02 * min(sizes)


@pytest.mark.parametrize("doc_id", [7, None])
def test_shard_sizes_are_balanced_with_many_identical_rows(spark, doc_id):
    rows = [(n, f"text {n}") for n in range(8000)] + [(doc_id, "repeated")] * 4000
    shards = collect_and_validate_shards(
        assign_shards(make_documents_df(spark, rows), 12), rows
    )
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(12)]
    assert max(sizes) < 1.02 * min(sizes)


def test_small_duplicate_groups_are_colocated_regardless_of_input_order(spark):
    rows = [(n, f"text {n % 2000}") for n in range(4000)]
    shards, reversed_input_shards = (
        collect_and_validate_shards(
            assign_shards(make_documents_df(spark, input_rows), 5, ranges_per_shard=8),
            rows,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert shards == reversed_input_shards
    assert (
        len({(row.text, row.shard) for shard in shards.values() for row in shard})
        <= 2004
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(300)]
    sharded_df = assign_shards(make_documents_df(spark, rows), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_id, shard in collect_and_validate_shards(sharded_df, rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet"))
        written_texts = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert written_texts == [row.text for row in shard]


def test_handles_edge_case_rows(spark):
    shards = collect_and_validate_shards(
        assign_shards(make_documents_df(spark, make_edge_case_rows()), 24),
        make_edge_case_rows(),
    )
    assert set(shards) < set(range(24))


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 24).collect() == []
