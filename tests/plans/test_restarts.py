"""Tests that restarts, crashes and reruns produce the same result as a single uninterrupted run."""

import inspect
import random

import pytest

from feedlens.plans.catalog import QUERIES
from feedlens.session import BATCH_BYTES_CONF
from feedlens.sources.tables import FileTable
from feedlens.workspace import Workspace
from tests.comparing import assert_matches_sql_definition, assert_same_rows, select
from tests.feeds import timestamp_at, line, message, make_edge_case_feed, write_tables

ARRIVAL_TIME_COLUMNS = {
    "listings": "fetched_at",
    "topic_messages": "msg_time",
    "socket_lines": "received_at",
}


def split_feed_into_two_loads(in_time_order: bool) -> tuple[dict, dict]:
    """Split the edge-case feed into an initial load and an incremental load of the remaining rows."""
    first_load = make_edge_case_feed()
    second_load = {}
    for name, ts_col in ARRIVAL_TIME_COLUMNS.items():
        rows = first_load[name]
        late = [
            row[ts_col] >= timestamp_at(days=1) if in_time_order else i % 2
            for i, row in enumerate(rows)
        ]
        first_load[name] = [row for row, is_late in zip(rows, late) if not is_late]
        second_load[name] = [row for row, is_late in zip(rows, late) if is_late]
    return first_load, second_load


def crash_after_a_write(run_job) -> None:
    """Run a job and inject a failure after it commits rows but before it checkpoints its progress."""
    original_commit = FileTable._commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(FileTable, "_commit", commit_and_fail)
        run_job()


def make_late_and_tied_rows() -> tuple[dict, dict]:
    """Build two loads: ten posts a minute apart, then a late post, a timestamp tie and a newer post."""

    def make_load(minutes_by_id: dict[int, int]) -> dict:
        posts = {
            post_no: dict(
                text=f"title {post_no}", subreddit="a", score=post_no, created_utc=1e9
            )
            for post_no in minutes_by_id
        }
        times = {
            post_no: timestamp_at(minutes=minute)
            for post_no, minute in minutes_by_id.items()
        }
        return dict(
            listings=[
                dict(
                    post,
                    post_id=f"p{n}",
                    title=post["text"],
                    fetched_at=times[n],
                    poll_id=1,
                )
                for n, post in posts.items()
            ],
            topic_messages=[message(n, times[n], **post) for n, post in posts.items()],
            socket_lines=[line(n, times[n], **post) for n, post in posts.items()],
        )

    first_load = make_load({post_no: post_no for post_no in range(10)})
    first_load["routes"] = [dict(subreddit="a", topic="posts_1")]
    return first_load, make_load({10: 2, 11: 9, 12: 90})


def test_late_line_detection_is_consistent_across_restarts_and_crashes(
    spark, tmp_path, set_conf
):
    set_conf(BATCH_BYTES_CONF, "1500")
    query = QUERIES["stream_late_lines"]
    rng = random.Random(0)
    delays = (rng.choice((0, 0, 0, 10, 30, 50, 60, 200)) for _ in range(80))
    lines = [
        line(n, timestamp_at(minutes=5 * n - d), subreddit="a", score=n)
        for n, d in enumerate(delays)
    ]
    for load in (lines[:37], lines[37:]):
        data_dir = write_tables(tmp_path / "data", socket_lines=load)
        crash_after_a_write(lambda: query(spark, data_dir, str(tmp_path / "work")))
        result_df = query(spark, data_dir, str(tmp_path / "work"))
    assert_matches_sql_definition(query, result_df, data_dir)
    assert sum(row.post_count for row in result_df.collect()) == len(lines)

    late_payloads = {
        row.line_id: lines[row.line_id]["value"] for row in result_df.dropna().collect()
    }
    late_lines_df = Workspace(spark, str(tmp_path / "work")).table("late_lines").read()
    assert len(late_payloads) > 10
    assert_same_rows(
        late_lines_df.select("line_id", "value").collect(), late_payloads.items()
    )


def test_backfill_is_idempotent(spark, odd_tables, tmp_path):
    inserted_df = QUERIES["backfill_archives"](spark, odd_tables, str(tmp_path))
    assert QUERIES["backfill_archives"](spark, odd_tables, str(tmp_path)).isEmpty()
    inserted_rows = inserted_df.filter("archive_no = 2").drop("archive_no").collect()
    backfilled_df = Workspace(spark, str(tmp_path)).table("backfilled_posts_2").read()
    assert inserted_rows
    assert_same_rows(
        backfilled_df.collect(),
        select("SELECT * FROM archive_2", odd_tables) + inserted_rows,
    )


def test_merge_seen_ids_is_idempotent(spark, odd_tables, tmp_path):
    first_run, second_run = (
        dict(QUERIES["merge_seen_ids"](spark, odd_tables, str(tmp_path)).collect())
        for _ in "12"
    )
    assert any(first_run.values())
    assert second_run == dict.fromkeys(first_run, False)
