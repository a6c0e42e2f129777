"""Track post state and score history across sightings, since topics hold only the first one."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, unix_micros

from feedlens.functions.times import period_index
from feedlens.operators.sequences import collapse_long_runs, collapse_runs
from feedlens.operators.skew import split_by_group_size
from feedlens.sources.dataset import Dataset
from feedlens.sources.replay import Replay, stage_in_order
from feedlens.sources.tables import Table
from feedlens.workspace import Workspace

_LATEST_VALUE_COLUMNS = ("title", "subreddit", "score", "num_comments", "created_utc")


def apply_sightings(
    state_table: Table, listings: DataFrame, label: str | None = None
) -> None:
    """Upsert a batch of sightings into the post state table. Read it with `newest("post_id")`.

    The merge is idempotent and resolves by fetch time, so batches may overlap or be out of order.
    """
    state_table.upsert(_build_post_states(listings), ["post_id"], _merge_states, label)


def upsert_post_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Upsert listings in batches; return each post's latest values, first score and max score."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    state_table = workspace.table("post_state")
    staging = stage_in_order(unix_micros("fetched_at"), num_batches)
    for label, batch_df in Replay(
        dataset, "listings", staging, workspace.path("replay")
    ).stretches():
        apply_sightings(state_table, batch_df, label)
    state_table.create(_build_post_states(dataset.read("listings")).schema)
    return state_table.newest("post_id")


def build_score_history(listings: DataFrame, task_limit: int = 10_000) -> DataFrame:
    """Build an SCD Type 2 history of each post's score and comment count.

    A version is valid from its first sighting until the next version starts; the current version
    has a null `valid_to`. Posts with more than `task_limit` sightings are split across tasks.
    """
    key_cols = ["post_id"]
    value_cols = ["score", "num_comments"]
    regular, skewed = split_by_group_size(
        listings.select(*key_cols, "fetched_at", *value_cols), key_cols, task_limit
    )
    bucket_id = period_index("fetched_at", timedelta(minutes=10))
    regular_runs = collapse_runs(
        regular.repartition(*key_cols).distinct(), key_cols, "fetched_at", value_cols
    )
    skewed_runs = collapse_long_runs(
        skewed.distinct(), key_cols, "fetched_at", value_cols, bucket_id
    )
    return regular_runs.unionByName(skewed_runs).select(
        "post_id",
        col("run_no").cast("int").alias("version_no"),
        *value_cols,
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("readings").alias("sightings"),
    )


def post_score_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store and return the versioned history of each post's score and comment count."""
    table = Workspace(spark, work_dir).table("score_history")
    table.append(build_score_history(Dataset(spark, data_dir).read("listings")))
    return table.last_commit()


def _build_post_states(listings: DataFrame) -> DataFrame:
    sightings = listings.select(
        "post_id",
        *_LATEST_VALUE_COLUMNS,
        col("score").alias("first_score"),
        col("score").alias("max_score"),
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("last_seen"),
    )
    return _merge_states(sightings)


def _merge_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("post_id")
        .agg(
            max_by(struct(*_LATEST_VALUE_COLUMNS), "last_seen").alias("current"),
            min_by("first_score", "first_seen").alias("first_score"),
            F.max("max_score").alias("max_score"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "post_id",
            "current.*",
            "first_score",
            "max_score",
            "first_seen",
            "last_seen",
        )
    )
