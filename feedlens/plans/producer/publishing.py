"""Publish posts to topics from batch polls, streaming listings or archives."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get_json_object, lit, rank, struct

from feedlens.operators.posts import (
    encode_posts,
    listings_as_posts,
    parse_posts,
    route_topics,
)
from feedlens.operators.ranking import top_per_group
from feedlens.operators.sets import union_all
from feedlens.operators.skew import look_up
from feedlens.schemas import LISTING, POST_FIELDS
from feedlens.sources.dataset import Dataset
from feedlens.sources.replay import replay_table
from feedlens.sources.topics import Topics
from feedlens.streaming.dedup import deduplicate_by_key
from feedlens.streaming.runner import Batch, StreamingQueryGroup, drain
from feedlens.workspace import Workspace


def select_new_posts_per_run(
    listings: DataFrame,
    polls: DataFrame,
    routes: DataFrame,
    posts_per_iteration: int = 10,
) -> DataFrame:
    """Return the sightings each poller run should publish, with `run_id` and the routed `topic`.

    Each poll of a followed subreddit selects its newest `posts_per_iteration * iteration` posts.
    Posts selected by an earlier poll in the same run are dropped. A run updates its seen ids only
    after each poll, so duplicates within a single poll are kept.

    Selection runs on the distinct keys of followed polls; titles and duplicate rows are shuffled
    only once, in the final join.
    """
    routed_polls = route_topics(polls, routes).drop("subreddit")
    (max_iteration,) = polls.agg(F.max("iteration")).first()
    # Using a struct sorts null creation times lowest and makes the join on them null-safe.
    sightings = listings.withColumn("post", struct("created_utc", "post_id"))
    join_keys = ["poll_id", "post"]
    max_poll_limit = (max_iteration or 0) * posts_per_iteration
    distinct_keys = look_up(
        sightings.select(join_keys), routed_polls, ["poll_id"], "left_semi"
    ).distinct()
    ranked = top_per_group(distinct_keys, ["poll_id"], [desc("post")], max_poll_limit)
    poll_limit = col("iteration").cast("long") * posts_per_iteration
    candidates = ranked.join(routed_polls, "poll_id").filter(
        col("rank_no") <= poll_limit
    )
    poll_window = Window.partitionBy("post.post_id", "run_id").orderBy(
        "polled_at", "poll_id"
    )
    new_posts = candidates.withColumn("poll_rank", rank().over(poll_window)).filter(
        "poll_rank = 1"
    )
    # Use a sort-merge join: both sides scale with the listings, and file size poorly predicts memory use.
    selected_keys = new_posts.select(*join_keys, "run_id", "topic").hint("merge")
    return sightings.join(selected_keys, join_keys).drop("post")


def publish_polls(
    listings: DataFrame,
    polls: DataFrame,
    routes: DataFrame,
    topics: Topics,
    label: str | None = None,
) -> None:
    """Publish each poller run's new posts, with `run_id` and `post_id` as message headers."""
    posts = listings_as_posts(select_new_posts_per_run(listings, polls, routes))
    topics.publish(encode_posts(posts, headers=["run_id", "post_id"]), label)


def publish_polled_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each poll's newest posts that its run has not seen, and return the messages."""
    dataset = Dataset(spark, data_dir)
    topics = Workspace(spark, work_dir).topics()
    publish_polls(
        dataset.read("listings"),
        dataset.read("polls"),
        dataset.read("routes"),
        topics,
        "polls",
    )
    return parse_posts(topics.read()).select(
        col("headers")["run_id"].cast("long").alias("run_id"),
        col("headers")["post_id"].alias("post_id"),
        "topic",
        *POST_FIELDS,
    )


def publish_new_posts(
    streams: StreamingQueryGroup,
    listings: DataFrame,
    routes: DataFrame,
    seen_ids: DataFrame | None,
    topics: Topics,
) -> None:
    """Publish only the first sighting of each followed post, with `post_id` as a seventh field.

    `seen_ids` is a stream, consumed in one batch, of the ids published before this job existed.
    These and all later ids are kept in streaming state, so they are read once, survive restarts
    and are shared across subreddits.
    """

    def publish_batch(first_sightings: DataFrame, batch: Batch) -> None:
        posts = listings_as_posts(first_sightings)
        if not topics.publish(
            encode_posts(posts, [*POST_FIELDS, "post_id"]), batch.label
        ):
            drain(first_sightings)

    routed_listings = route_topics(
        listings.select(LISTING.names).drop("poll_id"), routes
    )
    deduplicated = deduplicate_by_key(
        routed_listings, col("post_id"), ["fetched_at"], seen_ids
    )
    deduplicated.start(streams, "publish_new_posts", publish_batch)


def stream_publish_new_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the listings in time order, publish each new post once, and return the messages."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    topics = workspace.topics()
    routes = dataset.read("routes")
    seen_ids = dataset.stream("seen_ids", at_once=True)
    with workspace.streams() as streams:
        streams.feed(
            replay_table(dataset, "listings", "fetched_at", workspace.path("replay")),
            lambda listings: publish_new_posts(
                streams, listings, routes, seen_ids, topics
            ),
        )
    post_id = get_json_object(col("value").cast("string"), "$.post_id")
    return parse_posts(topics.read().select(post_id.alias("post_id"), "topic", "value"))


def republish_archives(
    archives: Mapping[str, DataFrame], topics: Topics, label: str | None = None
) -> None:
    """Publish every row of each archive to the topic given by its key in `archives`."""
    posts = union_all(
        archive.withColumn("topic", lit(topic)) for topic, archive in archives.items()
    )
    topics.publish(encode_posts(posts), label)


def replay_archives_to_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the archives for a new consumer; return each raw message and its parsed fields."""
    topics = Workspace(spark, work_dir).topics()
    republish_archives(Dataset(spark, data_dir).archive_by_topic(), topics, "archives")
    message = col("value").cast("string").alias("message")
    return parse_posts(topics.read().select("topic", message, "value"))
