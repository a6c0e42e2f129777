"""Transformations between polled listings, messages and posts, for both streaming and batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    current_timestamp,
    explode,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from feedlens.functions import json_posts
from feedlens.functions.times import format_iso_time, has_creation_time, parse_iso_time
from feedlens.schemas import CORE_FIELDS, POST_FIELDS


def route_topics(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep the rows whose `subreddit` has a route, and add the destination `topic`."""
    return df.join(routes.select("subreddit", "topic"), "subreddit")


def listings_as_posts(listings: DataFrame) -> DataFrame:
    """Map listings to the post schema: title as `text`, ISO fetch time as `ingest_time`."""
    posts = listings.withColumn("ingest_time", format_iso_time("fetched_at"))
    return posts.withColumnRenamed("title", "text")


def with_processing_time(df: DataFrame, name: str) -> DataFrame:
    """Add a processing-time column, constant per batch query or per streaming trigger."""
    return df.withColumn(name, current_timestamp())


def encode_posts(
    posts: DataFrame, fields: Sequence[str] = POST_FIELDS, headers: Sequence[str] = ()
) -> DataFrame:
    """Encode posts with a `topic` as JSON messages. Columns in `headers` become message headers."""
    header_entries = [
        expr for name in headers for expr in (lit(name), col(name).cast("string"))
    ]
    value = json_posts.encode_json(fields)
    return posts.select(
        "topic", value.alias("value"), create_map(*header_entries).alias("headers")
    )


def parse_posts(messages: DataFrame, *fields: str) -> DataFrame:
    """Replace the JSON in `value` with the given post fields (all six by default).

    No rows are dropped: a malformed message yields null fields.
    """
    return _with_post_fields(messages, fields or POST_FIELDS).drop("value")


def parse_core_posts(lines: DataFrame) -> DataFrame:
    """Parse the four core fields of the line feed with `parse_posts`."""
    return parse_posts(lines, *CORE_FIELDS)


def content_digest() -> Column:
    """Return a SHA-256 digest of a post's content for use in state; null if any input is null."""
    length_prefixed = (
        concat(octet_length(name), lit(":"), name) for name in ("text", "subreddit")
    )
    # Adding zero normalises -0.0 to 0.0; they compare equal but cast to different strings.
    return unhex(
        sha2(concat(*length_prefixed, (col("created_utc") + 0.0).cast("string")), 256)
    )


def check_messages(messages: DataFrame) -> DataFrame:
    """Add each message's six post fields and its `status`: the first validation error, or 'ok'.

    Checking JSON types needs a second, slower parse, so it runs only where types are ambiguous.
    """
    value = col("value")
    is_ambiguous = col("doubtful")
    has_valid_times = has_creation_time() & parse_iso_time("ingest_time").isNotNull()
    status = coalesce(
        when(is_ambiguous, json_posts.first_format_error(value, col("untyped"))),
        when(has_valid_times, "ok").otherwise("bad_time"),
    )
    posts = _with_post_fields(messages, POST_FIELDS)
    posts = posts.withColumn("doubtful", ~json_posts.has_unambiguous_types())
    with_variants = _with_column_evaluated_once(
        posts, "untyped", when(is_ambiguous, json_posts.parse_as_variants(value))
    )
    return with_variants.withColumn("status", status).drop("doubtful", "untyped")


def _with_post_fields(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = _with_column_evaluated_once(
        messages, "post", json_posts.parse_json(col("value"), fields)
    )
    columns = {field: col("post")[json_posts.wire_name(field)] for field in fields}
    return parsed.withColumns(columns).drop("post")


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so Spark cannot inline it into every filter on it."""
    return df.withColumn(name, explode(array(expr)))
