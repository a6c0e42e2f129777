"""Spark session setup, configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedlens.sources.files import Folder, TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Config key for the maximum input bytes per micro-batch. The default fits in the cluster's cache.
BATCH_BYTES_CONF = "spark.feedlens.batchBytes"
_BATCH_BYTES_PER_CORE = 256 * 2**20

_DEFAULTS = {
    "spark.app.name": "feedlens",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("scratch")

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources are set by `spark-submit` or `settings`."""
    return SparkSession.builder.config(
        map={**_DEFAULTS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum total size of the input files in one micro-batch, in bytes."""
    default = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_CONF, str(default)))


def build_file_stream_reader(
    spark: SparkSession, at_once: bool = False
) -> DataStreamReader:
    """Build a reader for all files, oldest first, capping micro-batch size unless `at_once`."""
    # By default, files that are a week older than the newest one would be skipped.
    reader = spark.readStream.option("maxFileAge", "100000d")
    return (
        reader
        if at_once
        else reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def new_shared_folder(spark: SparkSession) -> str:
    """Name an unused folder under `spark.checkpoint.dir`, which every executor can reach."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/feedlens-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in a temporary shared folder and read them back.

    The folder is kept until the enclosing `scratch` block exits, or else until the application
    ends. The result survives executor loss, has no lineage, and gives the optimizer accurate size
    statistics.
    """
    spark = rows.sparkSession
    folder = Folder.temporary(spark, new_shared_folder(spark))
    _SCRATCH_FOLDERS.get([]).append(folder)
    rows.write.parquet(folder.path("rows"))
    return spark.read.schema(rows.schema).parquet(folder.path("rows"))


@contextmanager
def scratch(keep_last: bool = False) -> Iterator[None]:
    """Delete this block's `materialize` outputs on exit, except the last one if `keep_last`."""
    folders: list[TemporaryFolder] = []
    token = _SCRATCH_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        if keep_last and folders:
            _SCRATCH_FOLDERS.get([]).append(folders.pop())
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run one Spark job per item concurrently, so straggler tasks do not leave cores idle.

    If a job fails, its exception is raised after the other jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
