"""Maintain the summary tables: the compacted score log and the daily summary."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    size,
    try_divide,
    unix_date,
)

from feedlens.functions.numbers import score_partial_aggregates
from feedlens.functions.times import (
    created_day,
    has_creation_time,
    period_index,
    utc_day,
)
from feedlens.operators.posts import parse_posts
from feedlens.operators.sequences import collapse_long_runs
from feedlens.plans.consumer.averages import log_readings
from feedlens.sources.dataset import Dataset, repartition_for_parsing
from feedlens.sources.replay import Replay
from feedlens.sources.tables import Table
from feedlens.workspace import Workspace

_SUMMARY_KEY = ("subreddit", "created_day")


def build_average_history(score_log: DataFrame) -> DataFrame:
    """Collapse each subreddit's consecutive readings with the same average into one row."""
    bucket_id = period_index("snapshot_time", timedelta(minutes=10))
    readings = log_readings(score_log)
    runs = collapse_long_runs(
        readings, ["subreddit"], "snapshot_time", ["average_score"], bucket_id
    )
    return runs.select(
        "subreddit",
        col("first_at").alias("first_logged"),
        col("last_at").alias("last_logged"),
        "average_score",
        col("previous.average_score").alias("previous_average"),
        "readings",
    )


def compact_score_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store and return the snapshot log, compacted to one row per change in average score."""
    table = Workspace(spark, work_dir).table("compact_score_log")
    table.append(build_average_history(Dataset(spark, data_dir).read("score_log")))
    return table.last_commit()


def summarise_loads(messages: DataFrame) -> DataFrame:
    """Compute the summary's partial aggregates for every UTC load day in a single pass."""
    return (
        parse_posts(messages, "subreddit", "score", "created_utc")
        .filter(has_creation_time())
        .groupBy("subreddit", created_day(), utc_day("msg_time").alias("load_day"))
        .agg(
            count("*").alias("post_count"),
            *score_partial_aggregates(),
            F.max("score").alias("max_score"),
        )
        .withColumn("load_days", array("load_day"))
        .drop("load_day")
    )


def upsert_daily_summary(summary_table: Table, batch_df: DataFrame, label: str) -> None:
    """Upsert `summarise_loads` output into the summary, unless `label` was already applied.

    Posts can arrive days after their creation, so a load may update rows for earlier days.
    Partition the summary by `created_day` so that only the affected days are read. Multiple batches
    from the same load day count as one load.
    """
    (affected_days,) = batch_df.agg(collect_set("created_day")).first()
    summary_table.upsert(
        batch_df,
        _SUMMARY_KEY,
        _merge_summaries,
        label,
        col("created_day").isin(affected_days),
    )


def read_daily_summary(summary_table: Table) -> DataFrame:
    """Return post counts, score statistics and load metadata per subreddit and creation day."""
    return summary_table.newest(*_SUMMARY_KEY).select(
        *_SUMMARY_KEY,
        "post_count",
        try_divide("score_sum", "score_count").alias("average_score"),
        "max_score",
        size("load_days").alias("loads"),
        array_max("load_days").alias("last_load"),
    )


def merge_daily_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally build a summary per subreddit and creation day from daily message loads."""

    def stage_daily_loads(messages: DataFrame, input_size: int) -> DataFrame:
        partial_aggregates = summarise_loads(
            repartition_for_parsing(messages, input_size)
        )
        return partial_aggregates.withColumn(
            "stretch", unix_date(array_max("load_days"))
        )

    workspace = Workspace(spark, work_dir)
    summary_table = workspace.table("daily_summary", "created_day")
    replay = Replay(
        Dataset(spark, data_dir),
        "topic_messages",
        stage_daily_loads,
        workspace.path("replay"),
    )
    summary_table.create(replay.schema)
    for label, batch_df in replay.stretches():
        upsert_daily_summary(summary_table, batch_df, label)
    return read_daily_summary(summary_table)


def _merge_summaries(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SUMMARY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("post_count", "score_sum", "score_count")
        ),
        F.max("max_score").alias("max_score"),
        array_distinct(flatten(collect_list("load_days"))).alias("load_days"),
    )
