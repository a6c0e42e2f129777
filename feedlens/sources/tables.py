"""Append-only tables whose writes can be retried after a failure without duplicating rows.

Each write is an atomic *commit*. A commit may have a label, such as a micro-batch ID, that acts as
an idempotency key: a second write with the same label is skipped. Data is never overwritten;
updates append new row versions, and readers select the latest.
"""

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by
from pyspark.sql.types import StringType, StructField, StructType

from feedlens.operators.ranking import top_per_group
from feedlens.operators.sets import semi_join
from feedlens.session import cached, build_file_stream_reader
from feedlens.sources.files import Folder

COMMIT_COLUMN = "commit_id"

# Labels a commit holding the latest version of every key. Caller labels cannot contain a dot.
_COMPACTED = "all.keys"
_UPSERTS_PER_CHECK = 4


class Table(ABC):
    """A table with one writer at a time and any number of readers."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def commit_count(self) -> int:
        """Return the number of committed writes."""

    @abstractmethod
    def history(self) -> DataFrame:
        """Return all rows, with a `commit_id` column that sorts in commit order."""

    @abstractmethod
    def last_commit(self) -> DataFrame:
        """Return the latest commit's rows: the current state of a table written as full snapshots."""

    @abstractmethod
    def _commit(self, df: DataFrame, label: str) -> None:
        """Write `df`, then atomically make it visible to readers."""

    @abstractmethod
    def _last_labelled(self, label: str) -> str | int | None:
        """Return the `commit_id` of the latest commit with this label, or None."""

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._last_labelled(label) is not None

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append `df`, creating the table if needed. Return False if `label` is already committed."""
        if label is not None and not re.fullmatch(r"[A-Za-z0-9-]+", label):
            raise ValueError(
                f"A label consists of letters, digits and hyphens, not {label!r}."
            )
        self.create(df.schema)
        if label is not None and self.has(label):
            return False
        self._commit(df, label or uuid.uuid4().hex)
        return True

    def read(self) -> DataFrame:
        """Return the rows of all commits."""
        return self.history().drop(COMMIT_COLUMN)

    def newest(self, *keys: str) -> DataFrame:
        """Return the latest version of each key. Keys must be unique within each commit."""
        versions_df = self._since_compaction()
        if self.commit_count() > 1:
            versions_df = top_per_group(
                versions_df, keys, [desc(COMMIT_COLUMN)], 1, rank_as=None
            )
        return versions_df.drop(COMMIT_COLUMN)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        key_filter: Column | None = None,
    ) -> None:
        """Insert new keys and update existing ones, writing only the keys in `updates_df`.

        `updates_df` should have few rows per key. `merge_fn` receives them with the matching stored
        rows and returns one row per key. `key_filter` limits which stored rows are read and must
        match every update. Read the result with `newest`.

        The table is compacted when the versions written since the last compaction outnumber the
        rows in that compaction, so cost scales with the number of keys rather than history length.
        """
        self.create(updates_df.schema)
        num_commits = self.commit_count()
        if num_commits == 0 or (label is not None and self.has(label)):
            self.append(merge_fn(updates_df), label)
            return
        if num_commits % _UPSERTS_PER_CHECK == 0:
            self._compact_if_due(keys)
        with cached(updates_df):
            stored_df = self._since_compaction().filter(
                lit(True) if key_filter is None else key_filter
            )
            matched_df = semi_join(stored_df, updates_df, keys)
            # Drop old versions after the union so that the window and `merge_fn` share one shuffle.
            latest_commit_id = F.max(COMMIT_COLUMN).over(Window.partitionBy(*keys))
            combined_df = matched_df.unionByName(
                updates_df, allowMissingColumns=True
            ).withColumn(
                "counts",
                col(COMMIT_COLUMN).isNull() | (col(COMMIT_COLUMN) == latest_commit_id),
            )
            self.append(
                merge_fn(combined_df.filter("counts").select(updates_df.columns)), label
            )

    def _since_compaction(self) -> DataFrame:
        commit_id = self._last_labelled(_COMPACTED)
        return (
            self.history()
            if commit_id is None
            else self.history().filter(col(COMMIT_COLUMN) >= commit_id)
        )

    def _compact_if_due(self, keys: Sequence[str]) -> None:
        row_counts_df = self._since_compaction().groupBy(COMMIT_COLUMN).count()
        if row_counts_df.agg(
            F.sum("count") > 2 * min_by("count", COMMIT_COLUMN)
        ).first()[0]:
            self._commit(self.newest(*keys), _COMPACTED)


class FileTable(Table):
    """A plain Parquet table with one partition directory per commit.

    Each commit is written to a hidden staging directory and published by renaming it. As with
    Spark's streaming checkpoints, the file system must support atomic renames.
    """

    _SCHEMA_FILE = "_schema.json"

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)

    def create(self, schema: StructType) -> None:
        if not self._folder.exists(self._SCHEMA_FILE):
            self._folder.write_text(self._SCHEMA_FILE, schema.json())
        elif _column_signatures(stored_schema := self._schema()) != _column_signatures(
            schema
        ):
            raise ValueError(
                f"{self._folder.uri} holds {stored_schema.simpleString()}, not {schema.simpleString()}."
            )

    def commit_count(self) -> int:
        return self._folder.count(f"{COMMIT_COLUMN}=*")

    def history(self) -> DataFrame:
        schema = self._schema()
        df = self._spark.read.schema(self._stored(schema)).parquet(self._folder.uri)
        return df.select(*schema.names, COMMIT_COLUMN)

    def last_commit(self) -> DataFrame:
        commit_dir = self._folder.last(f"{COMMIT_COLUMN}=*")
        if commit_dir is None:
            return self.read()
        schema = self._schema()
        return (
            self._spark.read.schema(schema)
            .parquet(self._folder.path(commit_dir))
            .select(schema.names)
        )

    def stream(self, first_commit: int = 0) -> DataFrame:
        """Stream the table's commits from `first_commit` onward, in bounded micro-batches."""
        schema = self._schema()
        reader = build_file_stream_reader(self._spark).schema(self._stored(schema))
        df = reader.parquet(self._folder.uri).filter(
            col(COMMIT_COLUMN) >= f"{first_commit:010d}"
        )
        return df.select(schema.names)

    def _last_labelled(self, label: str) -> str | None:
        commit_dir = self._folder.last(f"{COMMIT_COLUMN}=*_{label}")
        return commit_dir and commit_dir.removeprefix(f"{COMMIT_COLUMN}=")

    def _commit(self, df: DataFrame, label: str) -> None:
        with self._folder.publishing(
            f"{COMMIT_COLUMN}={self.commit_count():010d}_{label}"
        ) as path:
            df.write.parquet(path, partitionBy=self._partition_by)

    def _schema(self) -> StructType:
        if not self._folder.exists(self._SCHEMA_FILE):
            raise FileNotFoundError(f"No table has been written to {self._folder.uri}.")
        return StructType.fromJson(
            json.loads(self._folder.read_text(self._SCHEMA_FILE))
        )

    def _stored(self, schema: StructType) -> StructType:
        """Return the schema in Spark's read order: data columns, then partition columns."""
        data_fields = [
            field for field in schema if field.name not in self._partition_by
        ]
        partition_fields = [schema[name] for name in self._partition_by]
        return StructType(
            [*data_fields, StructField(COMMIT_COLUMN, StringType()), *partition_fields]
        )


def _column_signatures(schema: StructType) -> set[str]:
    """Return the column names and types, ignoring order and nullability."""
    return {field.simpleString() for field in schema}
