"""Tests for micro-batch output and state eviction in stateful streams."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import array_join, col, collect_list, sort_array

from feedlens.functions.times import DAY, HALF_HOUR
from feedlens.streaming.dedup import (
    Deduplication,
    deduplicate_with_ttl,
    deduplicate_by_key,
)
from feedlens.streaming.windows import TimeWindows
from feedlens.workspace import Workspace
from tests.feeds import timestamp_at


class MicroBatchRunner:
    """Restarts a streaming job from its checkpoint for each batch of (name, at, note) rows."""

    def __init__(self, spark, job, mode):
        self._spark = spark
        self._job = job
        self._mode = mode
        self._work = Workspace(spark)

    def feed(self, *rows):
        source, emitted = self._work.table("source"), []
        source.append(
            self._spark.createDataFrame(rows, "name string, at timestamp, note string")
        )
        with self._work.streams() as streams:
            job = self._job(source.stream())
            if isinstance(job, Deduplication):
                job.start(streams, "job", lambda df, _: emitted.extend(df.collect()))
            else:
                streams.start(
                    "job", job, lambda df, _: emitted.extend(df.collect()), self._mode
                )
        return sorted(row.note for row in emitted)

    def state_keys(self):
        state_df = self._spark.read.format("statestore").load(
            self._work.path("checkpoints/job")
        )
        return state_df.select("key.*").collect()

    def keys_ever_stored(self):
        reader = self._spark.read.options(readChangeFeed=True, changeStartBatchId=0)
        changes_df = reader.format("statestore").load(
            self._work.path("checkpoints/job")
        )
        return {key for (key,) in changes_df.select("key.*").collect()}


def test_earliest_row_per_key_is_emitted_once(spark):
    runner = MicroBatchRunner(
        spark, lambda df: deduplicate_by_key(df, col("name"), ["at"]), "update"
    )
    first = ("p1", timestamp_at(minutes=1), "first")
    assert runner.feed(("p1", timestamp_at(minutes=2), "later"), first, first) == [
        "first"
    ]
    assert runner.feed(
        ("p1", timestamp_at(days=900), "much later"),
        ("p2", timestamp_at(days=900), "new"),
    ) == ["new"]


def test_key_is_reemitted_after_gap_exceeds_ttl_and_later_evicted(spark):
    runner = MicroBatchRunner(
        spark, lambda df: deduplicate_with_ttl(df, "name", "at", DAY), "update"
    )
    assert runner.feed(*((name, timestamp_at(hours=1), name) for name in "abc")) == [
        "a",
        "b",
        "c",
    ]
    assert runner.feed(
        ("c", timestamp_at(hours=20), "seen but dropped"),
        ("a", timestamp_at(hours=25), "exactly a day"),
        ("b", timestamp_at(hours=25, microseconds=1), "just over a day"),
    ) == ["just over a day"]
    assert runner.feed(
        ("c", timestamp_at(hours=40), "kept alive"), ("d", timestamp_at(days=4), "d")
    ) == ["d"]
    assert runner.state_keys() == [("d",)]


def test_key_is_evicted_as_soon_as_ttl_expires(spark):
    runner = MicroBatchRunner(
        spark, lambda df: deduplicate_with_ttl(df, "name", "at", DAY), "update"
    )
    runner.feed(
        ("gone", timestamp_at(hours=1), ""), ("stays", timestamp_at(hours=2), "")
    )
    runner.feed(("new", timestamp_at(hours=26), ""))
    assert sorted(runner.state_keys()) == [("new",), ("stays",)]


def test_key_expiring_within_its_batch_is_never_written_to_state(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "1")
    runner = MicroBatchRunner(
        spark, lambda df: deduplicate_with_ttl(df, "name", "at", DAY), "update"
    )
    assert runner.feed(
        ("brief", timestamp_at(), "a"),
        ("kept", timestamp_at(days=2, microseconds=999), "b"),
    ) == ["a", "b"]
    assert runner.feed(
        ("kept", timestamp_at(days=3, microseconds=999), "exactly a day"),
        ("brief", timestamp_at(days=4), "c"),
        ("edge", timestamp_at(days=5, microseconds=999), "d"),
        ("last", timestamp_at(days=6, microseconds=999), "e"),
    ) == ["c", "d", "e"]
    assert (
        runner.feed(("edge", timestamp_at(days=6, microseconds=999), "exactly a day"))
        == []
    )
    assert runner.keys_ever_stored() == {"kept", "edge", "last"}


def test_ttl_deduplication_is_exact_when_keys_exceed_task_buffer(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr("feedlens.streaming.dedup._HELD_ROWS", 10)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(0)
    events = sorted((rng.randrange(240), f"p{rng.randrange(150)}") for _ in range(1200))
    expected, last_seen = [], {}
    for hour, name in events:
        if name not in last_seen or hour - last_seen[name] > 24:
            expected.append(f"{name} {hour}")
        last_seen[name] = hour

    runner = MicroBatchRunner(
        spark, lambda df: deduplicate_with_ttl(df, "name", "at", DAY), "update"
    )
    rows = [(name, timestamp_at(hours=hour), f"{name} {hour}") for hour, name in events]
    emitted = (
        runner.feed(*rows[:500])
        + runner.feed(*rows[500:550])
        + runner.feed(*rows[550:])
    )
    assert sorted(emitted) == sorted(expected)
    max_hour = max(last_seen.values())
    assert set(runner.state_keys()) == {
        (name,) for name in last_seen if max_hour - last_seen[name] <= 24
    }


def test_late_row_is_emitted_only_if_key_is_not_in_state(spark):
    runner = MicroBatchRunner(
        spark, lambda df: deduplicate_with_ttl(df, "name", "at", DAY), "update"
    )
    runner.feed(("a", timestamp_at(days=5), ""))
    late_rows = [
        ("a", timestamp_at(days=4.5), "known"),
        ("b", timestamp_at(days=4.5), "late"),
        ("c", timestamp_at(), "very late"),
    ]
    assert runner.feed(*late_rows) == ["late", "very late"]


def test_null_keys_bypass_deduplication_and_leave_no_state(spark):
    runner = MicroBatchRunner(
        spark, lambda df: deduplicate_by_key(df, col("name"), ["at"]), "update"
    )
    assert runner.feed(
        (None, timestamp_at(hours=1), "a"), (None, timestamp_at(hours=2), "b")
    ) == ["a", "b"]
    assert runner.feed((None, timestamp_at(hours=3), "c")) == ["c"]
    assert runner.state_keys() == []


def make_window_notes_aggregator(lateness: timedelta | None):
    notes = array_join(sort_array(collect_list("note")), "").alias("note")
    return lambda df: TimeWindows("at", lateness=lateness).aggregate(df, [notes])


def make_note_rows(**minute_by_note):
    return [
        ("any", timestamp_at(minutes=minute), note)
        for note, minute in minute_by_note.items()
    ]


@pytest.mark.parametrize("lateness, last", [(HALF_HOUR, ["bf"]), (None, ["ace", "bf"])])
def test_updated_windows_are_reemitted_until_watermark_passes(spark, lateness, last):
    runner = MicroBatchRunner(spark, make_window_notes_aggregator(lateness), "update")
    assert runner.feed(*make_note_rows(a=5, b=30)) == ["a", "b"]
    assert runner.feed(*make_note_rows(c=10, d=70)) == ["ac", "d"]
    assert runner.feed(*make_note_rows(e=20, f=35)) == last


def test_closed_windows_are_emitted_once_and_leave_no_state(spark):
    runner = MicroBatchRunner(spark, make_window_notes_aggregator(HALF_HOUR), "append")
    assert runner.feed(*make_note_rows(a=5, b=59)) == []
    assert runner.feed(*make_note_rows(c=10, d=60)) == ["ac"]
    assert len(runner.state_keys()) == 2
