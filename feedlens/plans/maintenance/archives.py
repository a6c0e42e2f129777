"""Consolidate the archives and backfill gaps caused by consumer downtime."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from feedlens.functions.times import parse_iso_time, utc_day
from feedlens.operators.posts import parse_posts
from feedlens.operators.sets import merge_sets, union_all
from feedlens.schemas import POST_FIELDS
from feedlens.session import run_concurrently
from feedlens.sources.dataset import Dataset, with_archive_no
from feedlens.sources.tables import Table
from feedlens.sources.topics import filter_topics
from feedlens.workspace import Workspace


def deduplicate_archives(archives: DataFrame) -> DataFrame:
    """Deduplicate posts within each archive, adding a `copies` count and a parsed ingest time.

    Rows with an unparseable ingest time are kept, with null `ingested_at` and `ingest_day`.
    """
    return (
        archives.groupBy("archive_no", *POST_FIELDS)
        .agg(count("*").alias("copies"))
        .withColumn("ingested_at", parse_iso_time("ingest_time"))
        .withColumn("ingest_day", utc_day("ingested_at"))
        .select("archive_no", *POST_FIELDS, "ingested_at", "ingest_day", "copies")
    )


def consolidate_archives(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the archives into one deduplicated table, partitioned by archive and ingest day.

    Each run writes a full new version, which replaces the previous one once it is committed.
    """
    partition_cols = ("archive_no", "ingest_day")
    table = Workspace(spark, work_dir).table("consolidated_archive", *partition_cols)
    # Rebalance to write a few evenly sized files per partition and split oversized days.
    table.append(
        deduplicate_archives(Dataset(spark, data_dir).archives()).hint(
            "rebalance", *partition_cols
        )
    )
    return table.last_commit()


def backfill_archive(messages: DataFrame, archive: Table) -> DataFrame:
    """Insert the distinct posts missing from the archive and return them.

    Posts are matched on all six fields. Messages with no parseable fields are skipped.
    """
    posts = parse_posts(messages.select("value")).dropna(how="all")
    archive.append(merge_sets(archive.read(), posts).filter("is_new").drop("is_new"))
    return archive.last_commit()


def backfill_archives(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of each archive from its topic and return the inserted posts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    source_archives = dataset.archive_by_topic()
    messages = dataset.read("topic_messages")

    def backfill_copy(topic: str) -> DataFrame:
        archive = workspace.table(f"backfilled_{topic}")
        archive.append(source_archives[topic], "seed")
        return with_archive_no(
            backfill_archive(filter_topics(messages, [topic]), archive), topic
        )

    return union_all(run_concurrently(spark, backfill_copy, source_archives))
