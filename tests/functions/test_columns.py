"""Tests for the timestamp and numeric column functions."""

import statistics
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from feedlens.functions import numbers, times


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_format_and_parse_as_utc_in_any_session_time_zone(
    spark, set_conf, zone
):
    set_conf("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        datetime(2024, 2, 29, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 0, 1, 20, tzinfo=UTC),
    ]
    formatted = times.format_iso_time("at")
    result_df = spark.createDataFrame(
        [(ts,) for ts in timestamps], "at timestamp"
    ).select(
        formatted,
        times.parse_iso_time(formatted) == col("at"),
        times.utc_day("at"),
        times.utc_hour("at"),
    )
    assert result_df.collect() == [
        (ts.strftime("%Y-%m-%dT%H:%M:%S.%f"), True, ts.date(), ts.hour)
        for ts in timestamps
    ]


def test_parse_iso_time_rejects_invalid_timestamps_and_other_formats(spark):
    valid = ["2024-02-29T00:00:00", "2024-03-08T23:59:59.000001"]
    invalid = [
        "2023-02-29T00:00:00",
        "2024-03-08T24:00:00",
        "2024-03-08T10:00:60",
        "2024-03-08 10:00:00",
        "2024-03-08T10:00:00.123",
        "2024-03-08T10:00:00Z",
        "2024-03-08T10:00:00\n",
        "",
        None,
    ]
    df = spark.createDataFrame([(value,) for value in valid + invalid], "value string")
    parseable_df = df.filter(times.parse_iso_time("value").isNotNull())
    assert [row.value for row in parseable_df.collect()] == valid


def test_floor_div_is_exact_beyond_double_precision(spark):
    values = [-7, -6, 0, 7, 2**62 + 1]
    df = spark.createDataFrame([(value,) for value in values], "value long")
    quotients = df.select(numbers.floor_div(col("value"), 3)).collect()
    assert quotients == [(value // 3,) for value in values]


def test_histogram_stddev_is_precise_for_large_values_with_low_variance(spark):
    value_counts = [(2**31 - 1, 3), (2**31 - 2, 4), (2**31 - 5, 1)]
    histogram_df = spark.createDataFrame(value_counts, "value int, copies long")
    (stddev,) = histogram_df.agg(numbers.histogram_stddev("value", "copies")).first()
    values = [value for value, count in value_counts for _ in range(count)]
    assert stddev == pytest.approx(statistics.stdev(values), rel=1e-12)
