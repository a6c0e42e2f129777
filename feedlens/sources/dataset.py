"""Read a directory of feed tables, each stored as a Parquet file or directory `<name>.parquet`."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import StructType

from feedlens import schemas
from feedlens.operators.sets import union_all
from feedlens.session import build_file_stream_reader
from feedlens.sources.files import Folder

# Maps each topic to its archive number.
ARCHIVE_NO_BY_TOPIC = {"posts_1": 1, "posts_2": 2, "posts_3": 3}
TOPICS = tuple(ARCHIVE_NO_BY_TOPIC)

TABLES = {
    "listings": schemas.LISTING,
    "polls": schemas.POLL,
    "routes": schemas.ROUTE,
    "seen_ids": schemas.SEEN_ID,
    "topic_messages": schemas.MESSAGE,
    "socket_lines": schemas.LINE,
    **{
        f"archive_{archive_no}": schemas.POST
        for archive_no in ARCHIVE_NO_BY_TOPIC.values()
    },
    "core_archive": schemas.CORE_POST,
    "score_log": schemas.SCORE_LOG,
    "consumer_offsets": schemas.CONSUMER_OFFSET,
}

# Spark's minimum split size is 4 MB, but JSON parsing is worth parallelizing at much smaller sizes.
_MIN_SPLIT_BYTES = 4 * 2**20
_JSON_BYTES_PER_TASK = 256 * 2**10


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in `folder`, using their predefined schemas."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a table, dropping any partition columns that are not in its schema."""
        df = self.spark.read.schema(TABLES[table_name]).parquet(self._path(table_name))
        return df.selectExpr(TABLES[table_name].names)

    def read_for_parsing(self, table_name: str) -> DataFrame:
        """Read a table of JSON values, repartitioning small inputs for parallel parsing."""
        return repartition_for_parsing(self.read(table_name), self._size(table_name))

    def files(self, table_name: str) -> list[str]:
        return self.read(table_name).inputFiles()

    def read_files(
        self, table_name: str, files: Sequence[str]
    ) -> tuple[DataFrame, int]:
        """Read the given `files` of a table and return their rows and total size in bytes."""
        if not files:
            return self.read(table_name).limit(0), 0
        df = self._rows_in(table_name, files)
        if len(files) == len(self.files(table_name)):
            return df, self._size(table_name)
        file_sizes_df = df.select(
            "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        return df, file_sizes_df.agg(zeroifnull(F.sum("file_size"))).first()[0]

    def stream(self, table_name: str, at_once: bool = False) -> DataFrame:
        """Stream a table, unordered, in bounded micro-batches or in a single one if `at_once`."""
        df = stream_parquet(
            self.spark, self._path(table_name), TABLES[table_name], at_once
        )
        return (
            repartition_for_parsing(df, self._size(table_name))
            if "value" in df.columns
            else df
        )

    def archive_by_topic(self) -> Mapping[str, DataFrame]:
        return {
            topic: self.read(f"archive_{number}")
            for topic, number in ARCHIVE_NO_BY_TOPIC.items()
        }

    def archives(self, *metadata_fields: str) -> DataFrame:
        """Union all topic archives, adding `archive_no` and the given file metadata fields."""
        metadata_columns = [f"_metadata.{name}" for name in metadata_fields]
        return union_all(
            with_archive_no(df.select("*", *metadata_columns), topic)
            for topic, df in self.archive_by_topic().items()
        )

    def stored_core_posts(self) -> DataFrame:
        """Union the archived posts of both feeds on their four shared columns."""
        return (
            self.archives()
            .select(*schemas.CORE_FIELDS)
            .unionByName(self.read("core_archive"))
        )

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _size(self, table_name: str) -> int:
        return Folder(self.spark, self.folder).size(f"{table_name}.parquet")

    def _rows_in(self, table_name: str, files: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(TABLES[table_name])
        if Folder(self.spark, self._path(table_name)).is_folder("."):
            reader.option("basePath", self._path(table_name))
        # Spark lists files as URIs but reads paths as glob patterns, so decode and escape them.
        escaped_paths = (
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files
        )
        return reader.parquet(*escaped_paths).selectExpr(TABLES[table_name].names)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, at_once: bool = False
) -> DataFrame:
    """Stream a Parquet file or directory with the columns in `schema`."""
    if not Folder(spark, path).is_folder("."):
        # The file source only accepts a single file as a glob pattern, so wrap its name in braces.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return (
        build_file_stream_reader(spark, at_once)
        .schema(schema)
        .parquet(path)
        .selectExpr(schema.names)
    )


def repartition_for_parsing(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition for JSON parsing if the input's size on disk would yield too few tasks."""
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _JSON_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 * ceil(size_bytes / _MIN_SPLIT_BYTES)
        else df
    )


def with_archive_no(df: DataFrame, topic: str) -> DataFrame:
    """Prepend an `archive_no` column with the topic's archive number."""
    return df.select(lit(ARCHIVE_NO_BY_TOPIC[topic]).alias("archive_no"), "*")
