"""Ingest newline-delimited JSON posts from a socket or from files.

Each line is first persisted to a table with an ID and an arrival timestamp, so all downstream jobs
see the same lines with the same timestamps, even after a restart.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, shiftright, xxhash64

from feedlens.operators.posts import with_processing_time
from feedlens.schemas import LINE
from feedlens.session import build_file_stream_reader
from feedlens.sources.tables import Table
from feedlens.streaming.runner import Batch, StreamingQueryGroup


def stream_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream lines from `socket://HOST:PORT` or from files arriving in a directory."""
    if not is_socket(source):
        return build_file_stream_reader(spark).text(source)
    address = urlsplit(source)
    reader = spark.readStream.format("socket")
    return reader.options(host=address.hostname, port=address.port).load()


def ingest_lines(
    spark: SparkSession, query_group: StreamingQueryGroup, source: str, table: Table
) -> None:
    """Start a streaming query that appends lines from `source` to `table`.

    Each file is ingested exactly once. Socket data sent while the job is stopped is lost.
    """

    def append_batch(lines_df: DataFrame, batch: Batch) -> None:
        # IDs preserve line order within a batch and start at a pseudorandom offset for each batch.
        id_offset = shiftright(xxhash64(lit(batch.label)), 1)
        numbered_df = lines_df.withColumn(
            "line_id", id_offset + monotonically_increasing_id()
        )
        table.append(numbered_df.select(LINE.names), batch.label)

    table.create(LINE)
    timestamped_df = with_processing_time(stream_lines(spark, source), "received_at")
    query_group.start(
        None if is_socket(source) else "record_lines", timestamped_df, append_batch
    )


def is_socket(source: str) -> bool:
    return urlsplit(source).scheme == "socket"
