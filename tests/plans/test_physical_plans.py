"""Tests for the physical plan properties that queries need to scale to large inputs."""

import inspect
import re

import pytest

from feedlens.plans.catalog import QUERIES
from feedlens.plans.line_feed.activity import get_changed_spike_flags
from feedlens.plans.producer.publishing import select_new_posts_per_run
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import FileTable
from feedlens.workspace import Workspace

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if len(inspect.signature(query).parameters) == 2
]


@pytest.fixture
def plan_of(capsys, set_conf):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cartesian_joins_forced_broadcasts_or_row_wise_udfs(
    spark, empty_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, empty_tables))
    assert not re.search("Cartesian|Broadcast|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name",
    [
        "newest_posts_per_subreddit",
        "rising_posts",
        "top_posts_per_day",
        "trending_title_words",
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_tables, plan_of, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, odd_tables))
    )


def test_poll_and_run_limits_are_applied_before_shuffles(spark, odd_tables, plan_of):
    tables = map(Dataset(spark, odd_tables).read, ("listings", "polls", "routes"))
    plan = plan_of(select_new_posts_per_run(*tables))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


def test_json_is_parsed_once_with_pruned_schema(spark, odd_tables, plan_of):
    plan = plan_of(QUERIES["routing_audit"](spark, odd_tables))
    assert plan.count("from_json") == 1
    assert re.findall(r"StructField\((\w+)", plan) == ["subreddit"]


def test_percentiles_scan_each_archive_once(spark, odd_tables, plan_of):
    result_df = QUERIES["score_distribution"](spark, odd_tables)
    result_df.collect()
    assert plan_of(result_df).partition("Initial Plan")[0].count("FileScan") == 3


def test_spike_detection_scans_only_adjacent_day_partitions(
    spark, odd_tables, tmp_path, plan_of
):
    QUERIES["stream_volume_spikes"](spark, odd_tables, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    counts = workspace.table("window_counts", "day")
    flags = workspace.table("volume_spikes", "day")
    changed_df = spark.createDataFrame(
        counts.read().filter("day = '2024-03-10'").dropna().collect()
    )
    for table in (counts, flags):
        table.append(table.read())
    plan = plan_of(get_changed_spike_flags(changed_df, counts, flags))
    day_filters = re.findall(r"PartitionFilters: \[day\S* IN \((.*?)\)", plan)
    assert set(day_filters) == {
        "2024-03-09,2024-03-10,2024-03-11",
        "2024-03-10,2024-03-11",
    }
    assert len(day_filters) == plan.count("FileScan")


def test_daily_merge_scans_only_affected_partitions(
    spark, odd_tables, plan_of, monkeypatch
):
    original_commit, plans = FileTable._commit, []

    def capture_plan_and_commit(table, df, label):
        plans.append(plan_of(df))
        original_commit(table, df, label)

    monkeypatch.setattr(FileTable, "_commit", capture_plan_and_commit)
    QUERIES["merge_daily_summary"](spark, odd_tables)
    assert re.search(r"PartitionFilters: \[[^]]*created_day", plans[-1])
    assert "topic_messages" not in "".join(plans)


def test_consolidated_archive_supports_partition_pruning(spark, odd_tables, plan_of):
    archive_df = QUERIES["consolidate_archives"](spark, odd_tables)
    plan = plan_of(archive_df.filter("archive_no = 2 AND ingest_day = '2024-03-09'"))
    assert re.search(r"PartitionFilters: \[[^]]*archive_no[^]]*2024-03-09", plan)
