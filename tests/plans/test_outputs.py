"""Tests for what jobs write to their tables and topics, in addition to the rows they return."""

import json

import pytest

from feedlens.plans import consumer, line_feed, maintenance, producer, quality
from feedlens.plans.maintenance.post_state import build_score_history
from feedlens.schemas import CORE_FIELDS, MESSAGE_POSITION_FIELDS, POST_FIELDS
from feedlens.sources.dataset import Dataset
from feedlens.workspace import Workspace
from tests.comparing import assert_matches_sql_definition, assert_same_rows, select
from tests.feeds import timestamp_at, line, write_tables

WIRE_FIELDS = [*CORE_FIELDS, "created_utc", "timestamp"]


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work"))


@pytest.mark.parametrize(
    "job, fields",
    [
        (producer.publish_polled_posts, WIRE_FIELDS),
        (producer.stream_publish_new_posts, [*WIRE_FIELDS, "post_id"]),
        (line_feed.stream_fanout_core_posts, list(CORE_FIELDS)),
    ],
)
def test_messages_are_unkeyed_and_have_every_field(
    spark, odd_tables, work, job, fields
):
    job(spark, odd_tables, work.folder)
    messages = work.topics().read().collect()
    assert messages
    assert all(
        row.msg_key is None and list(json.loads(row.value)) == fields
        for row in messages
    )


def test_archive_replay_round_trips_exactly(spark, odd_tables):
    rows = producer.replay_archives_to_topics(spark, odd_tables).collect()
    archives_sql = (
        "SELECT 'posts_' || archive_no, * EXCLUDE (archive_no) FROM archive_rows"
    )
    assert_same_rows(
        [(row.topic, *row[2:]) for row in rows], select(archives_sql, odd_tables)
    )
    assert all(
        json.loads(row.message) == dict(zip(WIRE_FIELDS, row[2:])) for row in rows
    )


def test_valid_posts_are_parsed_and_quarantine_preserves_raw_payload(
    spark, odd_tables, work
):
    validated_df = quality.validate_messages(spark, odd_tables, work.folder)
    valid_positions = set(validated_df.filter("status = 'ok'").drop("status").collect())
    for table, fields in {"sound_posts": POST_FIELDS, "quarantine": ["value"]}.items():
        columns = [*MESSAGE_POSITION_FIELDS, *fields]
        messages = select(f"SELECT {', '.join(columns)} FROM messages", odd_tables)
        expected = [
            row
            for row in messages
            if (row[:3] in valid_positions) == (table == "sound_posts")
        ]
        assert expected
        assert_same_rows(work.table(table).read().select(columns).collect(), expected)


def test_late_posts_are_written_to_separate_table(spark, odd_tables, work):
    consumer.stream_creation_windows(spark, odd_tables, work.folder)
    late_posts_sql = """
        SELECT topic, msg_partition, msg_offset, text FROM messages
        WHERE msg_time > time_bucket(INTERVAL 30 MINUTE, created_at) + INTERVAL 1 HOUR"""
    stored = (
        work.table("late_posts")
        .read()
        .select(*MESSAGE_POSITION_FIELDS, "text")
        .collect()
    )
    assert stored
    assert_same_rows(stored, select(late_posts_sql, odd_tables))


def test_late_lines_set_and_clear_spike_flags(spark, tmp_path, work):
    def ingest_and_get_spikes(first_id, hours):
        lines = [
            line(first_id + n, timestamp_at(hours=hour), subreddit="a")
            for n, hour in enumerate(hours)
        ]
        data_dir = write_tables(tmp_path / "data", socket_lines=lines)
        spikes = line_feed.stream_volume_spikes(spark, data_dir, work.folder).collect()
        return [(row.post_count, row.prior_count) for row in sorted(spikes)]

    assert ingest_and_get_spikes(0, [0] + [24] * 5 + [60] * 4) == [(5, 1)]
    assert ingest_and_get_spikes(100, [60] * 2) == [(5, 1), (6, 0)]
    assert ingest_and_get_spikes(200, [10] * 39) == [(6, 0)]


def test_new_line_updates_only_flags_for_affected_subreddit_and_day(
    spark, tmp_path, work
):
    def ingest_and_get_written_flags(first_id, *posts):
        lines = [
            line(n, timestamp_at(days=d), subreddit=name)
            for n, (d, name) in enumerate(posts, first_id)
        ]
        data_dir = write_tables(tmp_path / "data", socket_lines=lines)
        line_feed.stream_volume_spikes(spark, data_dir, work.folder)
        written_df = work.table("volume_spikes", "day").last_commit()
        return sorted(
            written_df.select("subreddit", "post_count", "prior_count").collect()
        )

    assert (
        len(
            ingest_and_get_written_flags(
                0, (0, "a"), *[(2, "a"), (2, "b"), (9, "a")] * 5
            )
        )
        == 3
    )
    assert ingest_and_get_written_flags(100, (1.5, "a")) == [("a", 5, 1)]


def test_late_line_rewrites_only_its_page_and_later_pages(spark, tmp_path, work):
    def ingest_and_get_written_pages(*seconds):
        lines = [
            line(second, timestamp_at(seconds=second), score=second)
            for second in seconds
        ]
        data_dir = write_tables(tmp_path / "data", socket_lines=lines)
        line_feed.stream_window_bundle_pages(spark, data_dir, work.folder, page_size=2)
        written_df = work.table("window_pages").last_commit()
        return sorted(written_df.select("page_no", "scores").collect())

    assert ingest_and_get_written_pages(10, 20, 30, 40) == [
        (1, [10, 20]),
        (2, [30, 40]),
    ]
    assert ingest_and_get_written_pages(50) == [(3, [50])]
    assert ingest_and_get_written_pages(35, 4000) == [
        (1, [4000]),
        (2, [30, 35]),
        (3, [40, 50]),
    ]


def test_score_history_is_unchanged_when_skewed_posts_are_split(spark, odd_tables):
    history_df = build_score_history(
        Dataset(spark, odd_tables).read("listings"), task_limit=4
    )
    assert_matches_sql_definition(
        maintenance.post_score_history, history_df, odd_tables
    )


def test_stream_and_batch_modes_are_timed_on_full_input(spark, odd_tables):
    rows = consumer.compare_stream_batch_times(spark, odd_tables).collect()
    dataset = Dataset(spark, odd_tables)
    assert {(row.source, row.mode): row.input_rows for row in rows} == {
        (source, mode): dataset.read(source).count()
        for source in ("topic_messages", "socket_lines")
        for mode in ("stream", "batch")
    }
    assert all(row.same_result and row.seconds > 0 for row in rows)
