"""Tests for file-backed topics and the records exchanged with Spark's Kafka connector.

The broker address is a dummy value; no connection is made.
"""

from collections import Counter

import pytest
from pyspark.sql.streaming import DataStreamReader

from feedlens.schemas import MESSAGE, MESSAGE_POSITION_FIELDS
from feedlens.session import BATCH_BYTES_CONF
from feedlens.sources.topics import (
    FileTopics,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
    deduplicate_messages,
)
from feedlens.workspace import Workspace
from tests.comparing import assert_same_rows

SENT_MESSAGES = [("a", b"one"), ("a", b"one"), ("b", b"two"), ("b", None)]


def make_outgoing_df(spark, rows=SENT_MESSAGES):
    return spark.createDataFrame(rows, "topic string, value binary")


def test_published_messages_have_unique_positions_and_null_keys(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path))
    assert [topics.publish(make_outgoing_df(spark), label) for label in "xxy"] == [
        True,
        False,
        True,
    ]
    messages = topics.read()
    assert_same_rows(messages.select("topic", "value").collect(), SENT_MESSAGES * 2)
    assert (
        messages.filter("msg_key IS NULL")
        .select(*MESSAGE_POSITION_FIELDS)
        .distinct()
        .count()
        == 8
    )
    assert topics.read("a").count() == 4


def test_subscriber_receives_each_message_from_its_topics_once(spark):
    work = Workspace(spark)
    topics = work.topics()
    sink = work.table("received")
    for _ in range(2):
        topics.publish(make_outgoing_df(spark))
        with work.streams() as streams:
            streams.write(
                "receive", topics.subscribe("b").select("topic", "value"), sink
            )
    assert_same_rows(sink.read().collect(), SENT_MESSAGES[2:] * 2)


def test_subscribing_at_latest_offset_skips_only_initial_backlog(spark):
    work = Workspace(spark)
    topics = work.topics()
    sink = work.table("received")
    for messages in (
        [("a", b"backlog")],
        [("a", b"while stopped"), ("b", b"new topic")],
        SENT_MESSAGES,
    ):
        topics.publish(make_outgoing_df(spark, messages))
        with work.streams() as streams:
            stream_df = topics.subscribe_at_newest(work.path("joined"))
            streams.write("receive", stream_df.select("topic", "value"), sink)
    expected = [("a", b"while stopped"), ("b", b"new topic"), *SENT_MESSAGES]
    assert_same_rows(sink.read().collect(), expected)


def make_kafka_records(spark, rows):
    """Simulate the Kafka source's output after a labelled, single-task write of `rows`."""
    records = to_kafka_records(make_outgoing_df(spark, rows).coalesce(1), "batch-7")
    assert dict(records.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    kafka_column_exprs = (
        "CAST(NULL AS BINARY) AS key",
        "0 AS partition",
        "0L AS offset",
        "timestamp_seconds(0) AS timestamp",
        "0 AS timestampType",
    )
    return records.selectExpr("*", *kafka_column_exprs)


def simulate_kafka_round_trip(spark, rows):
    return from_kafka_records(make_kafka_records(spark, rows))


@pytest.fixture
def broker(spark, monkeypatch):
    """Stub Spark's Kafka source and return its backing table and the captured reader options."""
    records_table = Workspace(spark).table("records")
    captured_options = {}
    records_table.create(make_kafka_records(spark, []).schema)

    def fake_load(_, **options):
        captured_options.update(options)
        return records_table.stream()

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    return records_table, captured_options


def test_kafka_subscriber_deduplicates_retried_writes(spark, broker):
    (records_table, _), work = broker, Workspace(spark)
    sink = work.table("received")
    partial_df = make_kafka_records(spark, SENT_MESSAGES).limit(3)
    for attempt_df in (
        partial_df,
        make_kafka_records(spark, SENT_MESSAGES[::-1]),
        make_kafka_records(spark, SENT_MESSAGES),
    ):
        records_table.append(attempt_df)
        with work.streams() as streams:
            streams.write(
                "receive", KafkaTopics(spark, "broker.invalid:1").subscribe(), sink
            )
    assert_same_rows(sink.read().select("topic", "value").collect(), SENT_MESSAGES)


def test_kafka_subscription_sets_rate_limit_and_starting_offsets(
    spark, broker, set_conf
):
    set_conf(BATCH_BYTES_CONF, "10240")
    _, options = broker
    KafkaTopics(spark, "broker.invalid:1").subscribe("a", "b")
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:1",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "10",
    }
    KafkaTopics(
        spark, "broker.invalid:1", {"maxOffsetsPerTrigger": "7"}
    ).subscribe_at_newest("")
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "7",
    )


def test_kafka_records_convert_to_message_schema(spark):
    messages = simulate_kafka_round_trip(spark, SENT_MESSAGES).drop("headers")
    assert messages.schema.simpleString() == MESSAGE.simpleString()


def test_retried_kafka_write_is_deduplicated(spark):
    combined_df = simulate_kafka_round_trip(spark, SENT_MESSAGES).union(
        simulate_kafka_round_trip(spark, SENT_MESSAGES[::-1])
    )
    assert_same_rows(
        deduplicate_messages(combined_df).select("topic", "value").collect(),
        SENT_MESSAGES,
    )


def test_retry_with_different_sequence_numbers_loses_no_messages(spark):
    combined_df = simulate_kafka_round_trip(spark, SENT_MESSAGES[2:]).union(
        simulate_kafka_round_trip(spark, SENT_MESSAGES)
    )
    actual = deduplicate_messages(combined_df).select("topic", "value").collect()
    assert Counter(map(tuple, actual)) >= Counter(SENT_MESSAGES)
