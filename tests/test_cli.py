"""End-to-end tests for the CLI commands, chained as an operator would run them."""

import json
from pathlib import Path

import pytest

from feedlens.cli import main
from feedlens.plans import consumer, producer
from feedlens.plans.catalog import QUERIES
from feedlens.schemas import CORE_FIELDS, POST
from feedlens.sources.database import Database
from feedlens.sources.dataset import TOPICS, Dataset
from feedlens.sources.tables import FileTable
from feedlens.sources.topics import FileTopics
from tests.comparing import assert_matches_sql_definition, assert_same_rows


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    """Return a CLI runner that expands {data} to the edge-case dataset and {tmp} to `tmp_path`."""
    return lambda cmd: main(
        [arg.format(data=odd_tables, tmp=tmp_path) for arg in cmd.split()]
    )


@pytest.fixture
def database(spark, tmp_path):
    """An embedded database that {tmp}/connections.toml describes."""
    embedded_db = Database.embedded(spark, str(tmp_path / "database"))
    config = f'[database]\nurl = "{embedded_db.url}"\npushDownPredicate = false\n'
    (tmp_path / "connections.toml").write_text(config)
    return embedded_db


def test_every_query_is_listed_and_documented_with_description(run, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert all(
        f"`{name}`" in docs and text in docs for name, text in descriptions.items()
    )


def test_query_result_is_printed_or_written_to_output(
    spark, run, odd_tables, tmp_path, capsys
):
    run("query batch_average_score --data {data}")
    assert "average_score" in capsys.readouterr().out
    run("query merge_seen_ids --data {data} --work {tmp}/work --output {tmp}/out")
    assert_matches_sql_definition(
        producer.merge_seen_ids, spark.read.parquet(f"{tmp_path}/out"), odd_tables
    )
    assert (tmp_path / "work" / "seen_ids").is_dir()


def test_pipeline_writes_listing_averages_to_database(
    spark, run, odd_tables, tmp_path, database
):
    run("land --polled {data}/listings.parquet --listings {tmp}/landed")
    run(
        "produce --listings {tmp}/landed --routes {data}/routes.parquet --topics {tmp}/topics"
        " --seen-ids {data}/seen_ids.parquet --work {tmp}/producer"
    )
    run(
        "consume --topics {tmp}/topics --log db:score_log --work {tmp}/consumer --output {tmp}/out"
        " --connections {tmp}/connections.toml "
        + " ".join(f"--archive {topic}=db:{topic}" for topic in TOPICS)
    )
    result_df = spark.read.parquet(f"{tmp_path}/out").drop("run_average")
    assert_matches_sql_definition(
        consumer.relay_listings_to_averages, result_df, odd_tables
    )
    assert database.table("score_log").read().count() == result_df.count() > 0


def test_polls_are_published_and_archived_once(spark, run, odd_tables, tmp_path):
    run("land --polled {data}/listings.parquet --listings {tmp}/landed")
    for _ in range(2):
        run(
            "publish --listings {tmp}/landed --polls {data}/polls.parquet"
            " --routes {data}/routes.parquet --topics {tmp}/topics --label monday"
        )
        run(
            "archive --topics {tmp}/topics --archive posts_3={tmp}/archive --work {tmp}/work"
        )
    published_df = producer.publish_polled_posts(spark, odd_tables).filter(
        "topic = 'posts_3'"
    )
    posts = published_df.drop("run_id", "post_id")
    archived_rows = (
        FileTable(spark, f"{tmp_path}/archive").read().select(posts.columns).collect()
    )
    assert archived_rows
    assert_same_rows(archived_rows, posts.collect())


def test_adopt_imports_plain_table_into_archive(
    spark, run, odd_tables, tmp_path, database
):
    posts = Dataset(spark, odd_tables).read("archive_1")
    database.append(posts.withColumnRenamed("ingest_time", "timestamp"), "old_posts")
    run(
        "adopt --plain-table old_posts --table {tmp}/new --connections {tmp}/connections.toml"
    )
    imported_df = FileTable(spark, f"{tmp_path}/new").read()
    assert_same_rows(imported_df.select(posts.columns).collect(), posts.collect())


def test_append_and_report_use_existing_plain_tables(spark, run, tmp_path, database):
    seed_df = spark.createDataFrame([("old", "a", 1, 0, 1e9, "then")], POST)
    database.append(seed_df.withColumnRenamed("ingest_time", "timestamp"), "posts")
    database.append(seed_df.select(*CORE_FIELDS), "core")
    log_df = seed_df.selectExpr(
        "subreddit", "2e0 AS average_score", "timestamp_seconds(9) AS timestamp"
    )
    database.append(log_df, "snapshots")
    topics = FileTopics(spark, f"{tmp_path}/topics")
    connections_arg = " --connections {tmp}/connections.toml"
    (tmp_path / "feed").mkdir()
    for score in (1000, 2, 6):
        post = json.dumps(dict(subreddit="a", score=score, timestamp="now"))
        topics.publish(
            spark.createDataFrame([("posts_1", post.encode())], ["topic", "value"])
        )
        (tmp_path / "feed" / f"{score}.txt").write_text(post)
        run(
            "append --topics {tmp}/topics --archive posts_1=posts --start newest"
            " --source {tmp}/feed --core-table core --work {tmp}/work" + connections_arg
        )
    appended_rows = [(None, "a", score, None, None, "now") for score in (2, 6)]
    assert_same_rows(
        database.scan("posts").collect(), seed_df.collect() + appended_rows
    )

    table_args = " --post-table posts --core-table core --log-table snapshots"
    run("report --output {tmp}/out" + table_args + connections_arg)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").drop("snapshot_time").collect(),
        [
            ("average", "a", None, None, 3.0, None),
            ("total", None, None, 4, None, 1000),
            ("count", "a", 1, 4, None, None),
            ("latest", "a", 1, None, 2.0, None),
        ],
    )


@pytest.mark.parametrize("run_length", ["", "--minutes 0.03 --lateness-minutes 30"])
def test_line_feed_is_delivered_and_reconciled(spark, run, tmp_path, run_length):
    posts = [json.dumps(dict(subreddit="a", score=score)) for score in (4, 4, -1)]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "lines.txt").write_text("\n".join([*posts, "not json"]))
    run(
        "lines --source {tmp}/feed --topics {tmp}/topics --topic onward --table {tmp}/posts"
        " --work {tmp}/work --window-minutes 5 --output {tmp}/out " + run_length
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").collect(),
        [
            ("all", None, 4, 4, 4, 4, True),
            ("subreddit", "a", 3, 3, 4, 4, True),
            ("subreddit", None, 1, 1, None, None, True),
        ],
    )
    assert FileTopics(spark, f"{tmp_path}/topics").read("onward").count() == 4


def test_socket_source_requires_run_duration(run):
    # Dummy address: no connection is made.
    with pytest.raises(SystemExit, match="--minutes"):
        run(
            "lines --source socket://feed.invalid:1 --topics {tmp}/a --table {tmp}/b --work {tmp}"
        )
