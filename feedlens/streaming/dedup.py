"""Streaming deduplication in which the earliest row wins and the state holds no rows.

`dropDuplicates` keeps an arbitrary row of a micro-batch and sends all copies of a key to one task.
Here the stateful step sees only keys, and tells what is remembered about them. Its answers travel
beside the batch's own rows, and an aggregate over both then picks the rows that pass. So copies
collapse before every shuffle, and the winner is defined.

Micro-batches should arrive in time order. A late row never displaces one that has passed, and never
gets lost if its key is unknown.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    min_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.functions.numbers import floor_div
from feedlens.functions.times import format_interval, to_micros
from feedlens.sources.tables import Table
from feedlens.streaming.runner import (
    Batch,
    BatchAction,
    StreamingQueryGroup,
    make_append_action,
)

# Tasks get this module's functions by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The local property that tells a micro-batch's tasks its watermark, in milliseconds.
_WATERMARK_PROPERTY = "feedlens.watermark"

# How many keys with their times a task gathers before it merges them.
_HELD_ROWS = 500_000


class Deduplication(NamedTuple):
    """A stream of rows and answers, and how to `pick` the passing rows from one of its batches."""

    stream: DataFrame
    pick: Callable[[DataFrame], DataFrame]

    def start(
        self, streams: StreamingQueryGroup, name: str, action: BatchAction
    ) -> None:
        """Call `action` with the rows that pass on each trigger."""
        stream, pick = self
        streams.start(
            name, stream, lambda both, batch: action(pick(both), batch), "update"
        )

    def write(self, streams: StreamingQueryGroup, name: str, table: Table) -> None:
        """Append the rows that pass to a table, exactly once."""
        table.create(self.stream.schema["row"].dataType)
        self.start(streams, name, make_append_action(table))


class _ExpiringDeduplication(Deduplication):
    """Tells the tasks how far the stream had come before their batch."""

    def start(
        self, streams: StreamingQueryGroup, name: str, action: BatchAction
    ) -> None:
        def informed(rows: DataFrame, batch: Batch) -> None:
            context = rows.sparkSession.sparkContext
            context.setLocalProperty(
                _WATERMARK_PROPERTY, str(streams.watermark_ms(name, batch))
            )
            try:
                action(rows, batch)
            finally:
                context.setLocalProperty(_WATERMARK_PROPERTY, None)

        super().start(streams, name, informed)


def deduplicate_by_key(
    stream: DataFrame, key: Column, order: Sequence[str], known: DataFrame | None = None
) -> Deduplication:
    """The first row of each `key` by `order`, and every row whose key is null.

    `order` must tell apart the rows with a null key. The keys in the one-column stream `known`
    count as seen from the batch in which they come. The state, two times per key, never expires.
    """
    rows = stream.select(key.alias("key"), struct(*stream.columns).alias("row"))
    keys = rows.select("key", current_timestamp().alias("trigger")).dropna()
    if known is not None:
        keys = keys.union(known.withColumn("trigger", timestamp_seconds(lit(0))))
    is_known = (F.min("trigger") < F.max("trigger")).alias("is_known")
    answers = keys.groupBy("key").agg(is_known).where("is_known")

    def pick(both: DataFrame) -> DataFrame:
        place = when(col("row").isNotNull(), struct(*(f"row.{name}" for name in order)))
        return (
            both.groupBy("key", when(col("key").isNull(), place))
            .agg(min_by("row", place).alias("row"), count("is_known").alias("answers"))
            .where(col("answers") == 0)
            .select("row.*")
        )

    return Deduplication(rows.unionByName(answers, allowMissingColumns=True), pick)


def deduplicate_with_ttl(
    stream: DataFrame, key: str, time: str, silence: timedelta
) -> Deduplication:
    """The rows whose key was not seen during the `silence` before them, both ends included.

    The state is each key's last time, and goes once the stream is more than `silence` past that.
    """
    length, at = to_micros(silence), col("at")
    row = struct(*stream.columns).alias("row")
    rows = stream.select(col(key).alias("key"), unix_micros(time).alias("at"), row)
    answers = _track_last_seen(rows.drop("row"), silence)

    def pick(both: DataFrame) -> DataFrame:
        # Of a key's rows in one period as long as the silence, only the first can pass.
        periods = both.groupBy("key", floor_div(at, length).alias("period")).agg(
            min_by("row", at).alias("row"),
            F.min(at).alias("first"),
            F.max(coalesce(at, "last_seen")).alias("last"),
        )
        # An answer has no period, and so comes before all others.
        by_period = Window.partitionBy("key").orderBy("period")
        previous = F.max("last").over(
            by_period.rowsBetween(Window.unboundedPreceding, -1)
        )
        passes = coalesce(col("first") - previous > length, col("first").isNotNull())
        return periods.withColumn("passes", passes).where("passes").select("row.*")

    return _ExpiringDeduplication(
        rows.unionByName(answers, allowMissingColumns=True), pick
    )


def _track_last_seen(sightings: DataFrame, memory: timedelta) -> DataFrame:
    """As `last_seen`, each `key`'s greatest `at` in earlier batches, if that can hold a row back.

    No built-in operator renews a key's expiry whenever it sees the key and also answers at once.
    """
    # A task holds its state updates in memory until it has emitted enough rows, so every call emits
    # one. A row of nulls neither passes nor holds another back.
    no_answer = pd.DataFrame({"key": [None], "last_seen": [None]})

    def remember(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield no_answer
            return
        before = state.getOption or ()
        last = max(
            [*before, *(int(frame["last"].to_numpy().max()) for frame in frames)]
        )
        state.update((last,))
        state.setTimeoutTimestamp(max(last // 1000, state.getCurrentWatermarkMs(), 1))
        yield pd.DataFrame({"key": key, "last_seen": before}) if before else no_answer

    answer = f"key {dict(sightings.dtypes)['key']}, last_seen long"
    timed = (
        _get_boundary_spans(sightings, to_micros(memory))
        .withColumn("time", timestamp_micros("last"))
        .withWatermark("time", format_interval(memory))
    )
    # Timestamps are slow to convert to pandas, so the microseconds stand in as the event time.
    return (
        timed.select(
            "key", col("last").alias("last", metadata=timed.schema["time"].metadata)
        )
        .groupBy("key")
        .applyInPandasWithState(
            remember,
            answer,
            "last_seen long",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _get_boundary_spans(sightings: DataFrame, memory: int) -> DataFrame:
    """The `first` and `last` time of the keys within `memory` microseconds of another batch.

    The state costs a Python call per key, and the other keys do not need it: what it knows of them
    is too old to matter, and what it would learn has expired when the batch ends.
    """

    def at_the_edges(spans: pa.Table) -> pa.Table:
        spans = _merge_spans(spans)
        watermark = TaskContext.get().getLocalProperty(_WATERMARK_PROPERTY)
        if watermark is None:
            return spans
        # The watermark trails the earlier batches by `memory`, and is cut to whole milliseconds.
        starts_late = pc.greater(
            spans["first"], int(watermark) * 1000 + 2 * memory + 1000
        )
        # The batch ends no earlier than any part of it.
        ends_early = pc.less(
            spans["last"], pc.subtract(pc.max(spans["last"]), memory + 1000)
        )
        return spans.filter(pc.invert(pc.and_(starts_late, ends_early)).fill_null(True))

    spans = sightings.select("key", col("at").alias("first"), col("at").alias("last"))
    return (
        spans.mapInArrow(
            lambda batches: _reduce_in_chunks(batches, _merge_spans), spans.schema
        )
        .repartition("key")
        .mapInArrow(
            lambda batches: _reduce_in_chunks(batches, at_the_edges), spans.schema
        )
    )


def _merge_spans(spans: pa.Table) -> pa.Table:
    merged = spans.group_by("key", use_threads=False).aggregate(
        [("first", "min"), ("last", "max")]
    )
    return pa.table(merged.columns, schema=spans.schema)


def _reduce_in_chunks(
    batches: Iterator[pa.RecordBatch], shrink: Callable[[pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Apply `shrink` to as many of a task's rows at once as it may hold."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _HELD_ROWS:
            held = shrink(pa.Table.from_batches(held)).to_batches()
            if 2 * sum(map(len, held)) >= _HELD_ROWS:
                yield from held
                held = []
    if held:
        yield from shrink(pa.Table.from_batches(held)).to_batches()
