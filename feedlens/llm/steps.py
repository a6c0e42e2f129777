"""Shared Spark helpers for size-bounded Arrow batches, materialisation and distributed counts."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.llm.arrays import from_binary_array, slice_by_budget
from feedlens.session import default_settings, materialize

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

# Intermediate arrays use about 40 bytes per character; this chunk size keeps them in the CPU cache.
CHUNK_BYTES = 2**18
_BYTES_PER_ROW = 64

# Executors hold several off-heap copies of each Arrow batch, so lower Spark's 64 MB default limit.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 15 * 2**20

_SOURCE_BYTES_PER_CORE = 2 * 2**20
_SOURCE_BYTES_PER_FILE = 2**30
_UNKNOWN_SIZE = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_COUNTERS_PER_SLICE = 1024
_SLICES_PER_BATCH = 128


def sanitise_utf8(name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(name).cast("string")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitise_utf8())


def materialise(rows: DataFrame, large: bool = False) -> DataFrame:
    """Write `rows` to shared storage and clean up the upstream shuffle files.

    Most results are much smaller than their input, so each task would write a tiny file. Unless
    `large` is set, repartition first to reduce the number of output files.
    """
    spark = rows.sparkSession
    size = _estimate_source_bytes(rows)
    if not large and size < _UNKNOWN_SIZE:
        cores = min(
            size // _SOURCE_BYTES_PER_CORE, spark.sparkContext.defaultParallelism
        )
        rows = rows.repartition(max(cores, size // _SOURCE_BYTES_PER_FILE + 1))
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows` from query plan statistics."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, casting the column mappings it yields to `schema`.

    Also sets the session's maximum Arrow batch size in bytes, unless it is already configured.
    """
    conf = rows.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_partition, spark_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that `columns` total about `size` bytes, or hold one oversized row."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        for row_slice in slice_by_budget(row_bytes + _BYTES_PER_ROW, size):
            yield batch[row_slice]


def compute_log_counts(
    rows: DataFrame, extract_slots: Callable[[Batches], Iterable[np.ndarray]], bits: int
) -> np.ndarray:
    """Return `4 * log2(1 + n)` as a byte for each of `2**bits` slots, where n is its total count.

    Each task computes partial counts, which are summed by slice on the executors. The driver
    therefore collects one byte per slot regardless of the input size.
    """
    width = min(_COUNTERS_PER_SLICE, 2**bits)
    schema = "slice long, values binary"

    def count_slots(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(2**bits, np.int64)
        for slots in extract_slots(batches):
            np.add.at(counts, slots, 1)
        slices = counts.reshape(-1, width)
        nonempty_ids = np.flatnonzero(slices.any(axis=1))
        for start in range(0, len(nonempty_ids), _SLICES_PER_BATCH):
            slice_ids = nonempty_ids[start : start + _SLICES_PER_BATCH]
            yield {
                "slice": slice_ids,
                "values": [slices[i].tobytes() for i in slice_ids],
            }

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        totals = defaultdict(int)
        for batch in batches:
            counts, _ = from_binary_array(batch["values"], np.int64)
            for slice_id, partial in zip(
                batch["slice"].to_pylist(), counts.reshape(-1, width)
            ):
                totals[slice_id] += partial
        quantised = [
            (4 * np.log2(1 + n)).astype(np.uint8).tobytes() for n in totals.values()
        ]
        yield {"slice": list(totals), "values": quantised}

    partial_counts = map_batches(rows, count_slots, schema).repartition("slice")
    log_counts = np.zeros((2**bits // width, width), np.uint8)
    for slice_id, quantised in map_batches(
        partial_counts, merge_counts, schema
    ).collect():
        log_counts[slice_id] = np.frombuffer(quantised, np.uint8)
    return log_counts.ravel()
