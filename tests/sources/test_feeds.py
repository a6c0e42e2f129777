"""Tests for the landing zone, line feeds, replays and location resolution."""

import json
import os
import time
from itertools import islice

import pytest
from pyspark.sql.functions import col, lit

from feedlens.schemas import LISTING
from feedlens.session import BATCH_BYTES_CONF
from feedlens.sources.connections import Connections
from feedlens.sources.database import DatabaseTable
from feedlens.sources.dataset import Dataset
from feedlens.sources.landing import land_listings, scan_listings, stream_listings
from feedlens.sources.lines import ingest_lines, stream_lines
from feedlens.sources.replay import Replay, stage_in_order, replay_table
from feedlens.sources.tables import FileTable
from feedlens.sources.topics import FileTopics, KafkaTopics
from feedlens.workspace import Workspace
from tests.comparing import assert_same_rows


def test_overlapping_loads_are_deduplicated_and_partitioned_by_day(
    spark, odd_tables, tmp_path
):
    listings = Dataset(spark, odd_tables).read("listings")
    for load_df in (listings.filter("post_id < 'p3'"), listings, listings):
        land_listings(load_df, str(tmp_path))
    landed_df = scan_listings(spark, str(tmp_path)).select(LISTING.names)
    assert_same_rows(landed_df.collect(), listings.collect())

    row_partitions = [
        (file.parent.name, json.loads(line)["fetched_at"][:10])
        for file in tmp_path.glob("*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert len(row_partitions) == listings.count()
    assert all(name == f"fetched_day={day}" for name, day in row_partitions)


def test_batch_and_stream_reads_ignore_extra_partition_columns(spark, odd_tables):
    messages = Dataset(spark, odd_tables).read("topic_messages")
    work = Workspace(spark)
    with_day_df = messages.selectExpr("*", "to_date(msg_time) AS day")
    with_day_df.write.parquet(
        work.path("topic_messages.parquet"), partitionBy=["day", "topic"]
    )
    dataset = Dataset(spark, work.folder)
    sink = work.table("streamed")
    with work.streams() as streams:
        streams.write("copy", dataset.stream("topic_messages"), sink)
    for df in (dataset.read("topic_messages"), sink.read()):
        assert_same_rows(df.collect(), messages.collect())


def test_text_files_are_ingested_once_with_ids_in_line_order(spark, tmp_path):
    work = Workspace(spark)
    table = work.table("lines")
    for name, text in (("first", "b\na\na\n"), ("second", "é\n")):
        (tmp_path / name).write_text(text, encoding="utf-8")
        with work.streams() as streams:
            ingest_lines(spark, streams, str(tmp_path), table)
    ingested_rows = table.read().orderBy("received_at", "line_id").collect()
    assert [row.value for row in ingested_rows] == ["b", "a", "a", "é"]
    assert len({row.line_id for row in ingested_rows}) == 4


def test_file_backlog_is_read_in_bounded_batches_regardless_of_age(
    spark, tmp_path, set_conf
):
    set_conf(BATCH_BYTES_CONF, "25")
    work = Workspace(spark)
    batch_sizes = {"lines": [], "listings": []}
    partition_dir = tmp_path / "fetched_day=2024-03-08"
    partition_dir.mkdir()
    for names, age_days in (("abcd", 0), ("e", 400)):
        for name in names:
            (partition_dir / name).write_text('{"score":1}\n')
            os.utime(partition_dir / name, (0, time.time() - age_days * 86_400))
        with work.streams() as streams:
            for (name, sizes), reader in zip(
                batch_sizes.items(), (stream_lines, stream_listings)
            ):
                source = reader(spark, str(tmp_path))
                streams.start(
                    name, source, lambda df, _, counts=sizes: counts.append(df.count())
                )
    assert batch_sizes == {"lines": [2, 2, 1], "listings": [2, 2, 1]}


def test_replay_reads_new_files_from_partitions_with_special_characters(
    spark, odd_tables
):
    messages = Dataset(spark, odd_tables).read("topic_messages")
    work = Workspace(spark)
    input_df = messages.withColumn("topic", lit("a [b]{c}* 100%"))
    dataset = Dataset(spark, work.folder)
    for load_df in (
        input_df.filter("msg_partition = 0"),
        input_df.filter("msg_partition = 1"),
    ):
        load_df.write.parquet(
            work.path("topic_messages.parquet"), "append", partitionBy="topic"
        )
        replay = Replay(
            dataset,
            "topic_messages",
            stage_in_order(col("msg_offset")),
            work.path("replay"),
        )
        replayed_rows = [
            row for _, chunk_df in replay.stretches() for row in chunk_df.collect()
        ]
        assert_same_rows(replayed_rows, load_df.collect())


def test_socket_and_text_file_sources_have_same_schema(spark, tmp_path):
    # Dummy address: the stream is never started, so no connection is made.
    socket_df = stream_lines(spark, "socket://feed.invalid:7000")
    assert socket_df.isStreaming
    assert socket_df.dtypes == stream_lines(spark, str(tmp_path)).dtypes


def test_interrupted_replay_resumes_in_time_order(spark, odd_tables, set_conf):
    set_conf(BATCH_BYTES_CONF, "5000")
    dataset = Dataset(spark, odd_tables)
    work = Workspace(spark)
    batches = []

    def replay():
        return replay_table(dataset, "socket_lines", "received_at", work.path("replay"))

    def consume(lines):
        with work.streams() as streams:
            timestamps_df = lines.select("received_at")
            streams.start(
                "take",
                timestamps_df,
                lambda df, _: batches.append(sorted(df.collect())),
            )

    consume(next(replay()))
    # The second run receives a new chunk but stops before consuming it.
    list(islice(replay(), 2))
    for lines in replay():
        consume(lines)
    assert len(batches) >= 3
    assert sum(batches, []) == sorted(
        dataset.read("socket_lines").select("received_at").collect()
    )


def test_locations_are_resolved_by_prefix(spark, tmp_path):
    # The address and password are dummy test values.
    config_path = tmp_path / "connections.toml"
    config_path.write_text(
        '[database]\nurl = "jdbc:mysql://db.invalid/feed"\npassword = "made-up"\n'
    )
    connections = Connections.load(spark, config_path)
    assert isinstance(connections.table("db:posts"), DatabaseTable)
    assert isinstance(connections.table(str(tmp_path / "posts")), FileTable)
    assert isinstance(connections.topics("kafka://broker.invalid:9092"), KafkaTopics)
    assert isinstance(connections.topics(str(tmp_path / "topics")), FileTopics)
    assert "made-up" not in repr(connections) + repr(connections.database())
    with pytest.raises(ValueError, match="url"):
        Connections.load(spark, None).table("db:posts")
