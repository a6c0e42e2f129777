"""Start, await and stop multiple streaming queries as a group."""

import json
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from datetime import timedelta
from itertools import chain
from math import inf
from threading import Lock
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.session import (
    cached,
    default_settings,
    is_local,
    run_concurrently,
    scratch,
)
from feedlens.sources.files import Folder
from feedlens.sources.tables import Table

# Config key for the processing-time trigger interval of continuously running queries.
TRIGGER_INTERVAL_CONF = "spark.feedlens.triggerInterval"

# State grows with the feed, so store it on executor disks instead of the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, Spark's default checkpointing spawns a process for every rename, and
# writes checksum files in addition to those that Hadoop already maintains.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 0.2

# Start queries one at a time, because each start temporarily changes the session config.
_QUERY_START_LOCK = Lock()


class Batch(NamedTuple):
    """A micro-batch identifier that is stable across replays after a failure."""

    query_id: str
    number: int

    @property
    def label(self) -> str:
        """Idempotency key for the batch's writes. Batch IDs alone repeat under a new checkpoint."""
        return f"{self.query_id}-{self.number}"


BatchAction = Callable[[DataFrame, Batch], None]


class _Job(NamedTuple):
    name: str | None
    stream: DataFrame
    action: BatchAction
    mode: str


class StreamingQueryGroup:
    """A group of streaming queries that share a root checkpoint directory.

    Start queries inside a `with` block. Exiting it blocks until all available data is processed.
    With a `duration`, they first run continuously for that long. If one fails, all are stopped and
    its error is raised. Queries restarted under the same names resume from their checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        duration: timedelta | None = None,
    ):
        self._spark = spark
        self._checkpoints = Folder(spark, checkpoint_dir)
        self._follow_until = (
            time.monotonic() + duration.total_seconds() if duration else None
        )
        self._is_fed = False
        self._jobs: list[_Job] = []
        self._queries: list[StreamingQuery] = []

    def start(
        self,
        name: str | None,
        stream: DataFrame,
        action: BatchAction,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query in `output_mode` that calls `action` on each micro-batch of `stream`.

        A query without a `name` is never resumed, which suits non-replayable sources.
        """
        self._jobs.append(_Job(name, stream, action, output_mode))
        return self._launch(self._jobs[-1], follow=self._follow_until is not None)

    def write(
        self, name: str, stream: DataFrame, table: Table, output_mode: str = "append"
    ) -> StreamingQuery:
        """Append each micro-batch of `stream` to a table, exactly once."""
        table.create(stream.schema)
        return self.start(name, stream, make_append_action(table), output_mode)

    def feed(
        self, replay: Iterator[DataFrame], start_queries: Callable[[DataFrame], None]
    ) -> None:
        """Call `start_queries` on a replayed stream and process one replay step per micro-batch.

        The queries keep running for the whole replay, so their state stays loaded.
        """
        self._is_fed = True
        start_queries(next(replay))
        for _ in chain([None], replay):
            for query in self._queries:
                query.processAllAvailable()
        self._stop()

    def watermark_ms(self, name: str, batch: Batch) -> int:
        """Read a batch's watermark from the query's offset log. It is unchanged on replay."""
        log_entry = self._checkpoints.read_text(f"{name}/offsets/{batch.number}")
        return json.loads(log_entry.splitlines()[1])["batchWatermarkMs"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._finish()
        finally:
            self._stop()

    def _launch(self, job: _Job, follow: bool) -> StreamingQuery:
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch():
                job.action(batch_df, Batch(query_id.result(), batch_id))

        writer = (
            job.stream.writeStream.outputMode(job.mode)
            .option(
                "checkpointLocation",
                self._checkpoints.path(job.name or uuid.uuid4().hex),
            )
            .foreachBatch(process_batch)
        )
        if follow:
            writer.trigger(
                processingTime=self._spark.conf.get(TRIGGER_INTERVAL_CONF, "10 seconds")
            )
        elif not self._is_fed:
            writer.trigger(availableNow=True)
        with _QUERY_START_LOCK, default_settings(self._spark, self._settings()):
            query = writer.start()
        query_id.set_result(query.id)
        self._queries.append(query)
        return query

    def _finish(self) -> None:
        if self._follow_until is not None:
            self._wait(self._follow_until)
            # Stopping can interrupt a batch, so a final bounded run completes it.
            self._stop()
            for job in self._jobs:
                if job.name is not None:
                    self._launch(job, follow=False)
        self._wait(inf)

    def _wait(self, deadline: float) -> None:
        running = self._queries
        while running and time.monotonic() < deadline:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]

    def _stop(self) -> None:
        while self._queries:
            self._queries.pop(0).stop()

    def _settings(self) -> dict[str, str]:
        settings = dict(_ROCKSDB_STATE_SETTINGS)
        if self._checkpoints.is_mounted:
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        if is_local(self._spark):
            # Stateful shuffles are not coalesced, and 200 state stores would overload one machine.
            num_cores = self._spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        return settings


def make_append_action(table: Table) -> BatchAction:
    """Return an action that appends each micro-batch to a table, exactly once."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not table.append(batch_df, batch.label):
            drain(batch_df)

    return append_batch


def drain(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since Spark commits state only if it is consumed."""
    batch_df.write.format("noop").mode("append").save()


def fan_out(*actions: BatchAction) -> BatchAction:
    """Return an action that caches a micro-batch and, if non-empty, runs `actions` concurrently."""

    def run_actions(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if batch_df.count():
                run_concurrently(
                    batch_df.sparkSession,
                    lambda action: action(batch_df, batch),
                    actions,
                )

    return run_actions
