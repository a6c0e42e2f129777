"""Replay a stored table in ordered chunks, for order-sensitive jobs.

Progress is tracked by input file rather than by timestamp. On each job start, new files are staged
as one *load*, partitioned by chunk ID (the `stretch` column). Rows that arrive late or tie with
earlier rows are delivered in the next chunk, and tables of all sizes use the same code path.
"""

import json
from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_micros

from feedlens.functions.times import DAY, period_index
from feedlens.operators.sequences import range_bucket_id
from feedlens.session import get_max_batch_bytes, build_file_stream_reader
from feedlens.sources.dataset import Dataset
from feedlens.sources.files import Folder

# Maps new rows and their on-disk size in bytes to the rows to stage, with an integer `stretch` column.
StagingStrategy = Callable[[DataFrame, int], DataFrame]

_MANIFEST_FILE = "_files.json"


def stage_in_order(sort_key: Column, num_chunks: int | None = None) -> StagingStrategy:
    """Range-partition by `sort_key` (a long) into `num_chunks`, or about one per micro-batch."""

    def assign_chunks(df: DataFrame, size_bytes: int) -> DataFrame:
        num_buckets = num_chunks or ceil(
            size_bytes / get_max_batch_bytes(df.sparkSession)
        )
        return df.withColumn("stretch", range_bucket_id(df, sort_key, num_buckets))

    return assign_chunks


def stage_by_day(time_col: str, *other_cols: str) -> StagingStrategy:
    """Stage the given columns in one chunk per non-empty UTC day."""
    return lambda df, _: df.select(
        time_col, *other_cols, period_index(time_col, DAY).alias("stretch")
    )


class Replay:
    """Stages a table's new files under `path` and iterates over the pending chunks."""

    def __init__(
        self, dataset: Dataset, name: str, staging_strategy: StagingStrategy, path: str
    ):
        self._spark = dataset.spark
        self._folder = Folder(dataset.spark, path)
        for subdir in ("loads", "inbox"):
            self._folder.make(subdir)
        load_ids = self._folder.names("loads/*")
        manifests = (
            self._folder.read_text(f"loads/{load_id}/{_MANIFEST_FILE}")
            for load_id in load_ids
        )
        staged_files = {file for manifest in manifests for file in json.loads(manifest)}
        new_files = sorted(set(dataset.files(name)) - staged_files)
        staged_df = staging_strategy(*dataset.read_files(name, new_files))
        self.schema = staged_df.drop("stretch").schema
        if new_files:
            # Publish the data and its input file manifest atomically.
            with self._folder.publishing(f"loads/{len(load_ids):010d}") as load_path:
                staged_df.hint("rebalance", "stretch").write.parquet(
                    load_path, partitionBy="stretch"
                )
                Folder(self._spark, load_path).write_text(
                    _MANIFEST_FILE, json.dumps(new_files)
                )

    def stretches(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield each pending chunk with its label, marking it done when the next is requested."""
        for label, chunk_dir in self._waiting():
            yield label, self._spark.read.schema(self.schema).parquet(
                self._folder.path(chunk_dir)
            )
            self._folder.rename(chunk_dir, f"inbox/{label}")

    def deliveries(self) -> Iterator[DataFrame]:
        """Move each pending chunk into `inbox`, then yield the stream that reads that directory."""
        reader = build_file_stream_reader(self._spark, at_once=True).schema(self.schema)
        inbox_df = reader.parquet(self._folder.path("inbox"), recursiveFileLookup=True)
        pending_chunks = list(self._waiting())
        if self._folder.count("inbox/*") or not pending_chunks:
            # A restarted job first finishes the chunks that were delivered before it stopped.
            yield inbox_df
        for label, chunk_dir in pending_chunks:
            self._folder.rename(chunk_dir, f"inbox/{label}")
            yield inbox_df

    def _waiting(self) -> Iterator[tuple[str, str]]:
        for load_id in self._folder.names("loads/*"):
            partition_dirs = self._folder.names(f"loads/{load_id}/stretch=*")
            for chunk_id in sorted(
                int(name.removeprefix("stretch=")) for name in partition_dirs
            ):
                yield f"{load_id}-{chunk_id}", f"loads/{load_id}/stretch={chunk_id}"


def replay_table(
    dataset: Dataset, name: str, time_col: str, path: str
) -> Iterator[DataFrame]:
    """Replay a table in timestamp order via `deliveries`, about one micro-batch at a time."""
    return Replay(
        dataset, name, stage_in_order(unix_micros(time_col)), path
    ).deliveries()
