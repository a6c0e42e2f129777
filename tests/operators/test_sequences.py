"""Tests that block-partitioned sequence operators match a sequential pass over each series."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, lit, nullif, shiftright

from feedlens.operators import sequences
from feedlens.operators.percentiles import build_cumulative_histogram, percentile
from feedlens.operators.skew import split_by_group_size
from tests.comparing import assert_same_rows

_rng = random.Random(1)
SERIES = {
    key: [
        (ts, _rng.choice((1, 1, 1, 5, -2)))
        for ts in sorted(_rng.sample(range(-99, 99), size))
    ]
    for key, size in {"long": 120, None: 20, "single": 1}.items()
}


@pytest.fixture
def rows(spark):
    records = [(key, *reading) for key, series in SERIES.items() for reading in series]
    return spark.createDataFrame(records[::-1], "key string, at long, value int")


@pytest.fixture(params=[0, 3, 20], ids="blocks of 2**{}".format)
def block(request, spark):
    return shiftright("at", request.param)


def test_running_max_and_sum(rows, block):
    running_max_df = sequences.running_max(
        rows, ["key"], "at", block, "value", "highest"
    )
    expected = []
    for key, series in SERIES.items():
        values = [value for _, value in series]
        scans = zip(series, accumulate(values, max), accumulate(values))
        expected += [
            (key, *reading, cummax, cumsum, sum(values))
            for reading, cummax, cumsum in scans
        ]
    running_sum_df = sequences.running_sum(
        running_max_df, ["key"], "at", block, "value"
    )
    assert_same_rows(running_sum_df.collect(), expected)


def test_consecutive_pairs(rows, block):
    pairs_df = sequences.consecutive_pairs(rows, ["key"], "at", block).select(
        "key", "before.*", "after.*"
    )
    expected = [
        (key, *a, *b) for key, series in SERIES.items() for a, b in pairwise(series)
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_collapse_runs_uses_null_safe_equality(rows, block):
    expected = []
    for key, series in SERIES.items():
        grouped = groupby(
            series, lambda reading: None if reading[1] == 1 else reading[1]
        )
        runs = [(value, [ts for ts, _ in run]) for value, run in grouped]
        adjacent_runs = zip([(None, []), *runs], runs, [*runs[1:], (None, [None])])
        for run_no, ((previous, _), (value, times), (_, next_times)) in enumerate(
            adjacent_runs, 1
        ):
            expected.append(
                (
                    key,
                    value,
                    run_no,
                    times[0],
                    times[-1],
                    len(times),
                    next_times[0],
                    previous,
                )
            )

    args = (rows.withColumn("value", nullif("value", lit(1))), ["key"], "at", ["value"])
    collapsed_df = sequences.collapse_runs(*args)
    for runs in (collapsed_df, sequences.collapse_long_runs(*args, block)):
        assert_same_rows(
            runs.withColumn("previous", col("previous.value")).collect(), expected
        )


@pytest.mark.parametrize(
    "limit, large", [(120, set()), (20, {"long"}), (19, {"long", None})]
)
def test_split_by_group_size_keeps_groups_intact(rows, limit, large):
    small_rows, large_rows = (
        df.collect() for df in split_by_group_size(rows, ["key"], limit)
    )
    assert {row.key for row in large_rows} == large
    assert {row.key for row in small_rows} == set(SERIES) - large
    assert_same_rows(small_rows + large_rows, rows.collect())


def test_percentiles_are_exact_across_blocks(spark):
    values = sorted(
        random.Random(2).choices([-(2**31), 0, 0, *range(-(2**20), 2**20, 9999)], k=700)
    )
    df = spark.createDataFrame(
        [(None, value) for value in [*values, None]], "key int, value int"
    )
    percents = (1, 7, 50, 99, 100)
    result_df = build_cumulative_histogram(df, ["key"], "value").agg(
        *(percentile("value", percent) for percent in percents)
    )
    assert list(result_df.first()) == [values[7 * percent - 1] for percent in percents]
