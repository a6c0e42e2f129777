"""Track seen post ids to deduplicate posts across overlapping polls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.times import DAY
from feedlens.operators.sets import merge_sets
from feedlens.sources.dataset import Dataset
from feedlens.sources.replay import replay_table
from feedlens.sources.tables import Table
from feedlens.streaming.dedup import deduplicate_with_ttl
from feedlens.streaming.runner import StreamingQueryGroup
from feedlens.workspace import Workspace


def filter_unseen_posts(listings: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Return all rows whose `post_id` is not in `seen_ids`, including repeat sightings."""
    return listings.join(seen_ids, "post_id", "left_anti")


def unseen_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled rows whose post is not yet in the stored set of seen ids."""
    dataset = Dataset(spark, data_dir)
    return filter_unseen_posts(dataset.read("listings"), dataset.read("seen_ids"))


def add_seen_ids(seen_ids: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the distinct union of seen and listed post ids, flagging additions with `is_new`."""
    return merge_sets(seen_ids.select("post_id"), listings)


def merge_seen_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge newly listed ids into the seen ids, then store and return the new version."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark, work_dir).table("seen_ids")
    seen_ids = table.last_commit() if table.commit_count() else dataset.read("seen_ids")
    table.append(add_seen_ids(seen_ids, dataset.read("listings")))
    return table.last_commit()


def append_deduplicated_listings(
    streams: StreamingQueryGroup,
    listings: DataFrame,
    table: Table,
    ttl: timedelta = DAY,
) -> None:
    """Append the sightings of posts that are new or were last seen more than `ttl` ago."""
    deduplicated = deduplicate_with_ttl(listings, "post_id", "fetched_at", ttl)
    deduplicated.write(streams, "keep_fresh_sightings", table)


def stream_dedup_with_expiry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed listings, expiring a post's state after one day without a sighting."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    table = workspace.table("fresh_sightings")
    with workspace.streams() as streams:
        streams.feed(
            replay_table(dataset, "listings", "fetched_at", workspace.path("replay")),
            lambda listings: append_deduplicated_listings(streams, listings, table),
        )
    return table.read()
