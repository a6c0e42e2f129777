"""Topics of unkeyed messages, backed by Kafka or by files.

Jobs publish rows with `topic`, a binary `value` and an optional `headers` string map. Consumers
receive messages with the `MESSAGE` schema plus `headers`.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    current_timestamp,
    lit,
    map_concat,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    unhex,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from feedlens.functions.times import DAY, format_interval
from feedlens.schemas import MESSAGE, MESSAGE_POSITION_FIELDS
from feedlens.session import get_max_batch_bytes
from feedlens.sources.files import Folder
from feedlens.sources.tables import FileTable

_HEADERS_FIELD = StructField("headers", MapType(StringType(), StringType()))

# Estimated message size, used to convert the micro-batch byte limit to a message count.
_MESSAGE_BYTES = 1024


class Topics(ABC):
    """A set of topics. All topics are read when no names are given."""

    @abstractmethod
    def publish(self, messages_df: DataFrame, label: str | None = None) -> bool:
        """Publish messages, or return False if `label` is known to have been published already.

        In either case, `read` returns the messages for a label only once.
        """

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read the current contents of the topics as a batch."""

    @abstractmethod
    def subscribe(self, *topics: str) -> DataFrame:
        """Read the topics as a single stream, starting from the earliest offsets."""

    @abstractmethod
    def subscribe_at_newest(self, offset_dir: str, *topics: str) -> DataFrame:
        """Like `subscribe`, but start from the latest offsets on the first run.

        The starting position is persisted immediately, in `offset_dir` or the stream's checkpoint,
        so no messages are missed if the job stops before reading any.
        """


class FileTopics(Topics):
    """Topics as partitions of a Parquet table, for jobs that share a file system but no broker."""

    # Number of low bits that `monotonically_increasing_id` uses for the per-partition row number.
    _ROW_BITS = 33

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = FileTable(spark, path, ["topic"])
        self._table.create(StructType([*MESSAGE, _HEADERS_FIELD]))

    def publish(self, messages_df: DataFrame, label: str | None = None) -> bool:
        base_offset = self._table.commit_count() << self._ROW_BITS
        row_no = monotonically_increasing_id().bitwiseAND((1 << self._ROW_BITS) - 1)
        records_df = messages_df.select(
            (row_no + base_offset).alias("msg_offset"),
            "topic",
            spark_partition_id().alias("msg_partition"),
            current_timestamp().alias("msg_time"),
            lit(0).alias("msg_time_type"),
            lit(None).cast("binary").alias("msg_key"),
            "value",
            _headers_column(messages_df).alias("headers"),
        )
        return self._table.append(records_df, label)

    def mirror(self, messages_df: DataFrame, label: str | None = None) -> bool:
        """Copy messages from other topics, preserving their partitions, offsets and timestamps."""
        records_df = messages_df.select(
            *MESSAGE.names, _headers_column(messages_df).alias("headers")
        )
        return self._table.append(records_df, label)

    def read(self, *topics: str) -> DataFrame:
        return filter_topics(self._table.read(), topics)

    def subscribe(self, *topics: str) -> DataFrame:
        return filter_topics(self._table.stream(), topics)

    def subscribe_at_newest(self, offset_dir: str, *topics: str) -> DataFrame:
        folder = Folder(self._spark, offset_dir)
        if not folder.exists("first_commit"):
            folder.write_text("first_commit", str(self._table.commit_count()))
        return filter_topics(
            self._table.stream(int(folder.read_text("first_commit"))), topics
        )


class KafkaTopics(Topics):
    """Kafka-backed topics. Requires the `spark-sql-kafka` connector, which receives `options`.

    Spark's Kafka sink is at-least-once. Labelled messages get a `message_id` header, which readers
    use to drop duplicates caused by retries. A subscription keeps deduplication state for
    `retry_horizon` after reading a message. Micro-batches are rate-limited unless overridden in
    `options`, so a backlog is deferred to later batches and never skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
        retry_horizon: timedelta = DAY,
    ):
        self._spark = spark
        self._retry_horizon = retry_horizon
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, messages_df: DataFrame, label: str | None = None) -> bool:
        writer = (
            to_kafka_records(messages_df, label).write.format("kafka").mode("append")
        )
        writer.options(**self._options).save()
        return True

    def read(self, *topics: str) -> DataFrame:
        records_df = (
            self._spark.read.format("kafka")
            .options(**self._source_options(topics))
            .load()
        )
        return deduplicate_messages(from_kafka_records(records_df))

    def subscribe(self, *topics: str) -> DataFrame:
        return self._follow(self._source_options(topics))

    def subscribe_at_newest(self, offset_dir: str, *topics: str) -> DataFrame:
        return self._follow(
            self._source_options(topics) | {"startingOffsets": "latest"}
        )

    def _follow(self, options: Mapping[str, str]) -> DataFrame:
        rate_limit = {
            "maxOffsetsPerTrigger": str(
                ceil(get_max_batch_bytes(self._spark) / _MESSAGE_BYTES)
            )
        }
        records_df = self._spark.readStream.load(
            format="kafka", **{**rate_limit, **options}
        )
        return deduplicate_messages(from_kafka_records(records_df), self._retry_horizon)

    def _source_options(self, topics: Sequence[str]) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._options,
            **subscription,
        }


def filter_topics(messages_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages_df.filter(col("topic").isin(*topics)) if topics else messages_df


def to_kafka_records(messages_df: DataFrame, label: str | None = None) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink.

    With a label, rows are sorted and numbered so that `message_id` is stable across retries.
    """
    headers = _headers_column(messages_df)
    if label is not None:
        messages_df = messages_df.sortWithinPartitions(
            "topic", "value", map_entries(headers)
        )
        message_id = concat_ws(":", lit(label), monotonically_increasing_id())
        headers = map_concat(headers, create_map(lit("message_id"), message_id))
    header_entries = map_entries(headers.cast("map<string,binary>"))
    return messages_df.select("topic", "value", header_entries.alias("headers"))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the `MESSAGE` schema plus `headers`."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("msg_partition"),
        col("timestamp").alias("msg_time"),
        col("timestampType").alias("msg_time_type"),
        col("key").alias("msg_key"),
        "value",
        map_from_entries("headers").cast(_HEADERS_FIELD.dataType).alias("headers"),
    )


def deduplicate_messages(
    messages_df: DataFrame, watermark_delay: timedelta = DAY
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame of messages by `message_id`.

    A write retried with different partitioning assigns the same IDs to different messages. Values
    are compared too, so this may leave duplicates but never loses a message. Streams keep one hash
    per message for `watermark_delay`. The watermark uses processing time, so no message is late.
    """
    message_id = coalesce(
        col("headers")["message_id"], concat_ws(":", *MESSAGE_POSITION_FIELDS)
    )
    dedup_key = unhex(
        sha2(concat_ws(":", "topic", message_id, sha2("value", 256)), 256)
    )
    keyed_df = messages_df.withColumns(
        {"identity": dedup_key, "read_at": current_timestamp()}
    )
    if messages_df.isStreaming:
        watermarked_df = keyed_df.withWatermark(
            "read_at", format_interval(watermark_delay)
        )
        return watermarked_df.dropDuplicatesWithinWatermark(["identity"]).select(
            messages_df.columns
        )
    return keyed_df.dropDuplicates(["identity"]).select(messages_df.columns)


def _headers_column(messages_df: DataFrame) -> Column:
    headers = col("headers") if "headers" in messages_df.columns else create_map()
    return headers.cast(_HEADERS_FIELD.dataType)
