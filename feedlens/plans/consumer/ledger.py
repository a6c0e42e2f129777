"""A ledger of what each micro-batch consumed from each topic partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, zeroifnull

from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.streaming.runner import Batch, BatchAction
from feedlens.workspace import Workspace


def make_ledger_writer(ledger: Table) -> BatchAction:
    """Return a `StreamingQueryGroup.start` action writing one row per batch, topic and partition."""

    def write_entries(messages: DataFrame, batch: Batch) -> None:
        entries = messages.groupBy("topic", "msg_partition").agg(
            count("*").alias("message_count"),
            zeroifnull(F.sum(octet_length("value"))).alias("byte_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("msg_time").alias("last_msg_time"),
        )
        ledger.append(
            entries.withColumn("batch_no", lit(batch.number).cast("long")), batch.label
        )

    return write_entries


def ledger_totals(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries per topic partition across all batches."""
    return entries.groupBy("topic", "msg_partition").agg(
        F.sum("message_count").alias("message_count"),
        F.sum("byte_count").alias("byte_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max("last_msg_time").alias("last_msg_time"),
    )


def stream_batch_ledger(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record every micro-batch in a ledger and return the totals per topic partition."""
    workspace = Workspace(spark, work_dir)
    ledger = workspace.table("ledger")
    with workspace.streams() as streams:
        messages = Dataset(spark, data_dir).stream("topic_messages")
        streams.start("ledger", messages, make_ledger_writer(ledger))
    return ledger_totals(ledger.read())
