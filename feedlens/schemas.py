"""Schema definitions for posts and related tables."""

from pyspark.sql.types import StructType


def _build_schema(**fields: str) -> StructType:
    schema = StructType()
    for name, data_type in fields.items():
        schema.add(name, data_type)
    return schema


_CORE_FIELD_TYPES = dict(
    text="string", subreddit="string", score="integer", num_comments="integer"
)

# Post schema for the line feed.
CORE_POST = _build_schema(**_CORE_FIELD_TYPES)

# Post schema for topics and archives. `ingest_time` is the producer's unparsed timestamp.
POST = _build_schema(**_CORE_FIELD_TYPES, created_utc="double", ingest_time="string")

# A snapshot of a post as returned by one poll.
LISTING = _build_schema(
    post_id="string",
    title="string",
    subreddit="string",
    score="integer",
    num_comments="integer",
    created_utc="double",
    fetched_at="timestamp",
    poll_id="long",
)

POLL = _build_schema(
    poll_id="long",
    run_id="long",
    iteration="integer",
    subreddit="string",
    polled_at="timestamp",
)

ROUTE = _build_schema(subreddit="string", topic="string")

SEEN_ID = _build_schema(post_id="string")

MESSAGE = _build_schema(
    msg_offset="long",
    topic="string",
    msg_partition="integer",
    msg_time="timestamp",
    msg_time_type="integer",
    msg_key="binary",
    value="binary",
)

LINE = _build_schema(line_id="long", value="string", received_at="timestamp")

SCORE_LOG = _build_schema(
    subreddit="string", average_score="double", snapshot_time="timestamp"
)

# A consumer's offset commit for one partition. `committed_offset` is the next offset to read.
CONSUMER_OFFSET = _build_schema(
    commit_id="long",
    consumer="string",
    topic="string",
    msg_partition="integer",
    committed_offset="long",
    committed_at="timestamp",
)

CORE_FIELDS = tuple(CORE_POST.names)
POST_FIELDS = tuple(POST.names)

# The columns that identify a message.
MESSAGE_POSITION_FIELDS = ("topic", "msg_partition", "msg_offset")

# Messages and archives have no post ID, so these fields serve as a natural key.
POST_CONTENT_KEY = ("text", "subreddit", "created_utc")
