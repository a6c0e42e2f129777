"""Tests for top-N, row numbering, sampling and bundling on groups that span multiple tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from feedlens.operators import bundles
from feedlens.operators.ranking import number_rows, rank_by_count, top_per_group
from feedlens.operators.sampling import sample_per_group
from tests.comparing import assert_same_rows

GROUP_SIZES = {"hot": 2500, None: 40, "single": 1}


@pytest.fixture
def rows(spark, set_conf):
    """Return the numbers from 1 to the group size for each group, in random order."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [
        (key, number + 1) for key, size in GROUP_SIZES.items() for number in range(size)
    ]
    random.Random(0).shuffle(records)
    return spark.createDataFrame(records, "key string, number int")


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_per_group_returns_first_n_rows(rows, limit):
    actual = top_per_group(rows, ["key"], ["number"], limit).collect()
    expected = [
        (key, n, n)
        for key, size in GROUP_SIZES.items()
        for n in range(1, min(size, limit) + 1)
    ]
    assert_same_rows(actual, expected)


def test_row_numbers_are_consecutive_across_tasks(rows):
    actual = number_rows(rows, ["key"], [desc("number")], "row_no").collect()
    expected = [
        (key, size - n, n + 1) for key, size in GROUP_SIZES.items() for n in range(size)
    ]
    assert_same_rows(actual, expected)


def test_equal_counts_share_a_rank(spark):
    counts_df = spark.createDataFrame(
        [(1, 9), (1, 9), (1, 4), (2, 4)], "day int, posts long"
    )
    actual = rank_by_count(counts_df, "day", "posts", "rank_no").collect()
    assert_same_rows(actual, [(1, 9, 1), (1, 9, 1), (1, 4, 3), (2, 4, 1)])


def test_samples_are_uniform_and_depend_only_on_seed(rows):
    def collect_sample(df, seed):
        return set(sample_per_group(df, ["key"], ["number"], 500, seed).collect())

    sample = collect_sample(rows, 1)
    assert Counter(row.key for row in sample) == {"hot": 500, None: 40, "single": 1}
    assert sample == collect_sample(rows.repartition(3), 1) != collect_sample(rows, 2)
    quintile_counts = Counter(
        (row.number - 1) // 500 for row in sample if row.key == "hot"
    )
    assert all(70 <= quintile_counts[quintile] <= 130 for quintile in range(5))


def test_bundles_preserve_order_and_nulls_across_pages(rows):
    array_columns = {"number": "numbers", "odd": "odds"}
    rows = rows.dropna().withColumn("odd", when(col("number") % 2 == 1, col("number")))
    pages_df = bundles.pack(rows, "key", ["number"], array_columns, page_size=64)
    stored_df = rows.sparkSession.createDataFrame(pages_df.collect(), pages_df.schema)

    assert max(len(page.numbers) for page in stored_df.collect()) == 64
    assert_same_rows(
        bundles.unpack(stored_df, "key", array_columns).collect(), rows.collect()
    )
    assert_same_rows(
        bundles.unpack_numbered(stored_df, "key", array_columns).collect(),
        rows.select("key", "number", "number", "odd").collect(),
    )
    concatenated = dict(bundles.concat_pages(stored_df, "key", ["odds"]).collect())
    assert concatenated == {
        "hot": [n if n % 2 else None for n in range(1, 2501)],
        "single": [1],
    }
