"""End-to-end producer and consumer pipeline, from polled listings to a comparison of averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from feedlens.plans.consumer.comparison import run_consumer
from feedlens.plans.producer.publishing import publish_new_posts
from feedlens.sources.dataset import TOPICS, Dataset
from feedlens.sources.landing import land_listings, stream_listings
from feedlens.sources.replay import Replay, stage_in_order
from feedlens.workspace import Workspace


def relay_listings_to_averages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land listings, publish and consume new posts, then compare streaming and batch averages.

    Each stage reads only the previous stage's output. The archives start empty, so a `status`
    other than 'equal' means that the pipeline lost or duplicated a post.
    """
    dataset = Dataset(spark, data_dir)
    work = Workspace(spark, work_dir)
    landing_zone = work.path("landed_listings")
    topics = work.topics()
    routes = dataset.read("routes")
    seen_ids = dataset.stream("seen_ids", at_once=True)
    replay = Replay(
        dataset,
        "listings",
        stage_in_order(unix_micros("fetched_at")),
        work.path("replay"),
    )
    for _, listings_batch in replay.stretches():
        land_listings(listings_batch, landing_zone)
        # Start after landing finishes: a concurrent query could read a batch's files out of order.
        with work.streams() as streams:
            landed_listings = stream_listings(spark, landing_zone, at_once=True)
            publish_new_posts(streams, landed_listings, routes, seen_ids, topics)

    archives = {topic: work.table(f"archive_{topic}") for topic in TOPICS}
    comparison = run_consumer(
        work, topics.subscribe(*TOPICS), archives, work.table("score_log")
    )
    return comparison.drop("run_average")
