"""Tests for sigma clipping and the Bloom filter."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from feedlens.operators.bloom import build_filter, probe_filter
from feedlens.operators.clipping import sigma_clip
from tests.comparing import assert_same_rows


def reference_sigma_clip(values):
    retained, passes = values, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            return len(values), len(retained), passes, float(mean), max(retained)
        retained, passes = inliers, passes + 1


@pytest.mark.parametrize("task_limit", [12, 1000])
def test_sigma_clip_is_exact_in_one_task_and_across_tasks(spark, task_limit):
    rng = random.Random(0)
    groups = {
        "stays long": [*rng.choices(range(30), k=80), 500, -(2**31), 2**31 - 1],
        "becomes short": [*range(11)] * 5 + [90, 10**4, 10**8],
        "exactly three deviations away": [0] * 9 + [10],
        None: [7],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(records, "key string, value int")
    assert_same_rows(
        sigma_clip(df, "key", "value", task_limit=task_limit).collect(),
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    size = 100_000
    ids_df = spark.range(2 * size).select(
        F.hex("id").alias("id"), (col("id") < size).alias("known")
    )
    build_filter(ids_df.filter("known"), "id").write.parquet(str(tmp_path / "filter"))
    probed_df = probe_filter(
        ids_df, "id", spark.read.parquet(str(tmp_path / "filter")), "hit"
    )

    hits = dict(probed_df.groupBy("known").agg(count_if("hit")).collect())
    assert hits[True] == size
    assert hits[False] < 0.003 * size
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir()) < 3 * size
    )
