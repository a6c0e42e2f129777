"""Tests for temporal joins against a brute-force comparison of all pairs."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from feedlens.operators import sequences, temporal
from feedlens.operators.sequences import range_bucket_id
from tests.comparing import assert_same_rows


def make_timestamped_df(spark, rows, schema):
    """Create a DataFrame with a timestamp column `at` derived from `second`."""
    return spark.createDataFrame(rows, schema).withColumn(
        "at", timestamp_seconds("second")
    )


def make_random_events(seed, count):
    rng = random.Random(seed)
    return [(rng.choice("aaab"), rng.randrange(-50, 200)) for _ in range(count)]


@pytest.mark.parametrize("block_seconds", [1, 16, 1000])
def test_as_of_join_matches_latest_reading_at_or_before_each_row(spark, block_seconds):
    rows = [*make_random_events(0, 150), ("never read", 5)]
    readings = set(make_random_events(1, 30))
    joined_df = temporal.join_as_of(
        make_timestamped_df(spark, rows, "key string, second int"),
        "at",
        make_timestamped_df(spark, readings, "key string, second int").toDF(
            "key", "read_second", "read_at"
        ),
        "read_at",
        "key",
        timedelta(seconds=block_seconds),
    )
    expected = [
        (
            key,
            second,
            max((s for k, s in readings if k == key and s <= second), default=None),
        )
        for key, second in rows
    ]
    assert_same_rows(
        joined_df.select("key", "second", "read_second").collect(), expected
    )


@pytest.mark.parametrize("task_limit", [0, 8, 100_000])
def test_response_horizon_bounds_are_inclusive(spark, task_limit):
    requests = make_random_events(2, 120)
    responses = make_random_events(3, 120)
    horizon = timedelta(seconds=7)
    records = [(*event, 0) for event in requests] + [(*event, 1) for event in responses]
    events_df = make_timestamped_df(
        spark, records, "key string, second int, answers int"
    ).withColumn(
        "period", temporal.explode_horizon_periods("at", col("answers") > 0, horizon)
    )
    counts_df = temporal.count_responses(
        events_df, ["key"], "at", horizon, task_limit
    ).filter("answers = 0")

    expected = []
    for key, second in requests:
        matches = [s for k, s in responses if k == key and second <= s <= second + 7]
        expected.append((key, second, len(matches), min(matches, default=None)))
    first_response_second = unix_seconds("first_answer_at")
    result_df = counts_df.select("key", "second", "answer_count", first_response_second)
    assert_same_rows(result_df.collect(), expected)


def test_skewed_key_is_sorted_in_bounded_blocks(spark, monkeypatch):
    horizon = timedelta(minutes=30)
    event_time = timestamp_micros(col("id") * 60_000)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(30_000).withColumns(
        {"key": key, "at": event_time, "answers": col("id") % 2}
    )
    df = df.withColumn(
        "period", temporal.explode_horizon_periods("at", col("answers") > 0, horizon)
    )
    single_task_rows = temporal.count_responses(df, ["key"], "at", horizon).collect()

    def record_max_size(input_df, *keys):
        sort_sizes.append(
            input_df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return input_df

    sort_sizes = []
    one_sort = temporal._count_in_one_sort
    in_blocks = sequences._in_blocks
    monkeypatch.setattr(
        temporal,
        "_count_in_one_sort",
        lambda x, *args: one_sort(record_max_size(x, "key", "period"), *args),
    )
    monkeypatch.setattr(
        sequences,
        "_in_blocks",
        lambda *args: record_max_size(in_blocks(*args), "series", "block"),
    )
    distributed_df = temporal.count_responses(
        df, ["key"], "at", horizon, task_limit=100
    )
    assert_same_rows(distributed_df.collect(), single_task_rows)
    assert len(sort_sizes) == 3 and max(sort_sizes) <= 100


def test_range_buckets_contain_every_row_once_in_order(spark):
    events = make_random_events(4, 200)
    df = make_timestamped_df(spark, events, "key string, second int")
    buckets_df = df.groupBy(range_bucket_id(df, unix_micros("at"), 4)).agg(
        collect_list("second")
    )
    bucket_seconds = [sorted(bucket) for _, bucket in sorted(buckets_df.collect())]
    assert sum(bucket_seconds, []) == sorted(second for _, second in events)
    assert all(30 <= len(bucket) <= 70 for bucket in bucket_seconds)
