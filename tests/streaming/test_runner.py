"""Tests for startup, failure handling and recovery of streaming query groups."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedlens.streaming.runner import TRIGGER_INTERVAL_CONF, fan_out
from feedlens.workspace import Workspace


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture
def source(spark, work):
    table = work.table("source")
    table.append(spark.range(5))
    return table


def refuse(rows, batch):
    raise OSError("the sink is down")


def test_query_failure_stops_all_queries_in_group(spark, work, source):
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        with work.streams(timedelta(minutes=5)) as streams:
            streams.write("healthy", source.stream(), work.table("copy"))
            streams.start("failing", source.stream(), refuse)
    assert spark.streams.active == []


def test_restart_after_partial_fan_out_commits_only_missing_write(work, source):
    sink_a = work.table("one")
    sink_b = work.table("other")

    def append_to(table):
        return lambda rows, batch: table.append(rows, batch.label)

    with pytest.raises(StreamingQueryException), work.streams() as streams:
        streams.start("deliver", source.stream(), fan_out(append_to(sink_a), refuse))
    assert (sink_a.commit_count(), sink_b.commit_count()) == (1, 0)
    with work.streams() as streams:
        streams.start(
            "deliver", source.stream(), fan_out(append_to(sink_a), append_to(sink_b))
        )
    assert (sink_a.read().count(), sink_b.read().count()) == (5, 5)


def test_fan_out_skips_empty_batches(work, source):
    with work.streams() as streams:
        query = streams.start(
            "deliver", source.stream().filter("id < 0"), fan_out(refuse)
        )
    assert query.lastProgress["batchId"] == 0


def test_batches_after_checkpoint_loss_are_not_skipped_as_retries(spark, work, source):
    sink = work.table("copy")
    for _ in range(2):
        with Workspace(spark).streams() as streams:
            streams.write("copy", source.stream(), sink)
    assert sink.read().count() == 10


def test_timed_run_processes_data_arriving_mid_run(spark, work, source, set_conf):
    set_conf(TRIGGER_INTERVAL_CONF, "100 milliseconds")
    counts = work.table("counts")
    with work.streams(timedelta(seconds=1)) as streams:
        query = streams.write(
            "count", source.stream().groupBy().count(), counts, "complete"
        )
        query.processAllAvailable()
        source.append(spark.range(3))
    assert sorted(counts.read().collect()) == [(5,), (8,)]
    assert spark.streams.active == []


def test_state_store_uses_rocksdb_and_session_config_is_restored(spark, work, source):
    original_conf = spark.conf.getAll
    with work.streams() as streams:
        query = streams.write("once", source.stream().distinct(), work.table("ids"))
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.getAll == original_conf
