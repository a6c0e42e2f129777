"""JDBC access to tables in a relational database such as MySQL."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, monotonically_increasing_id
from pyspark.sql.types import StructType

from feedlens.session import is_local
from feedlens.sources.files import Folder
from feedlens.sources.tables import COMMIT_COLUMN, Table

_TRANSFER_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}

# Session config keys with this prefix are JDBC options, such as `url` and `user`.
DATABASE_CONF_PREFIX = "spark.feedlens.database."


def get_session_jdbc_options(spark: SparkSession) -> dict[str, str]:
    return {
        key.removeprefix(DATABASE_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(DATABASE_CONF_PREFIX)
    }


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `options` holds Spark JDBC options, including `user` and `password`."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, path: str) -> "Database":
        """Return an in-process Derby database, for trying out jobs without a database server."""
        folder = Folder(spark, path)
        if not (is_local(spark) and folder.is_mounted):
            raise ValueError(
                "Executors cannot reach an embedded database; pass a JDBC URL."
            )
        folder.make("logs")
        local_path = folder.uri.removeprefix("file:")
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{local_path}/logs/derby.log"
        )
        # Disable predicate pushdown: Derby stores strings as CLOBs, which it cannot compare.
        return cls(
            spark,
            f"jdbc:derby:{local_path}/data;create=true",
            {"pushDownPredicate": "false"},
        )

    @classmethod
    def of_session(cls, spark: SparkSession, embedded_path: str) -> "Database":
        """Return the database configured in the session, falling back to an `embedded` one."""
        options = get_session_jdbc_options(spark)
        if "url" not in options:
            return cls.embedded(spark, embedded_path)
        return cls(spark, options["url"], options)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert `df` as is, creating the table if needed. Retries insert duplicate rows."""
        writer = df.write.format("jdbc").options(**self._options(table))
        writer.option("numPartitions", self.connections).mode("append").save()

    def scan(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a full table, in parallel if `split_by` names an integer partition column."""
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        if split_by is not None:
            lower_bound, upper_bound = self.bounds(table, split_by)
            if lower_bound != upper_bound:
                reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load()

    def scan_evenly(self, table: str, *columns: str) -> DataFrame:
        """Read a full table with no key in parallel, using modulo partitioning on integer `columns`.

        Unlike range partitioning, this avoids skew on heavy-tailed values such as scores.
        """
        reader = self.spark.read
        num_partitions = self.connections
        quoted = {name.lower(): self._quoted(name) for name in self.scan(table).columns}
        sum_expr = " + ".join(
            f"MOD(COALESCE({quoted[name]}, 0), {num_partitions})" for name in columns
        )
        predicates = [
            f"ABS(MOD({sum_expr}, {num_partitions})) = {i}"
            for i in range(num_partitions)
        ]
        return reader.options(**self._options(table)).jdbc(
            self.url, table, predicates=predicates
        )

    def table(self, name: str) -> "DatabaseTable":
        return DatabaseTable(self, name)

    def bounds(self, table: str, column: str) -> tuple[int | None, int | None]:
        """Return a column's min and max, pushing the aggregation down to the database."""
        quoted_column = self._quoted(column)
        query = f"(SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}) bounds"
        return tuple(self.scan(query).first())

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _options(self, table: str) -> dict[str, str]:
        return {**_TRANSFER_OPTIONS, **self.options, "url": self.url, "dbtable": table}


class DatabaseTable(Table):
    """A database table whose readers see each write exactly once, even after retries.

    Spark inserts each partition in a separate transaction, so a failed job leaves a partial write
    and a lost executor can cause a partition to be inserted twice. Rows therefore carry `write_id`
    and `row_no`. A write becomes visible once it is recorded in `<name>_commits`, and readers
    deduplicate its rows by row number.
    """

    _COMMITS = (
        StructType()
        .add(COMMIT_COLUMN, "long")
        .add("write_id", "long")
        .add("label", "string")
    )

    def __init__(self, database: Database, name: str):
        self._database = database
        self._name = name
        self._commits_name = f"{name}_commits"
        self._created = False

    def create(self, schema: StructType) -> None:
        if not self._created:
            self._database.append(self._numbered(self._no_rows(schema), 0), self._name)
            self._database.append(self._no_rows(self._COMMITS), self._commits_name)
            self._created = True

    def commit_count(self) -> int:
        _, last_commit_id = self._database.bounds(self._commits_name, COMMIT_COLUMN)
        return 0 if last_commit_id is None else last_commit_id + 1

    def history(self) -> DataFrame:
        df = self._database.scan(self._name, split_by="row_no")
        deduplicated_df = df.dropDuplicates(["write_id", "row_no"])
        commits_df = self._commits().drop("label").distinct()
        return deduplicated_df.join(commits_df, "write_id").drop("write_id", "row_no")

    def last_commit(self) -> DataFrame:
        (write_id,) = self._commits().agg(max_by("write_id", COMMIT_COLUMN)).first()
        df = self._database.scan(self._name, split_by="row_no")
        deduplicated_df = df.filter(col("write_id") == write_id).dropDuplicates(
            ["row_no"]
        )
        return deduplicated_df.drop("write_id", "row_no")

    def _last_labelled(self, label: str) -> int | None:
        return (
            self._commits()
            .filter(col("label") == label)
            .agg(F.max(COMMIT_COLUMN))
            .first()[0]
        )

    def _commit(self, df: DataFrame, label: str) -> None:
        write_id = secrets.randbits(63)
        self._database.append(self._numbered(df, write_id), self._name)
        commit_df = self._database.spark.range(1, numPartitions=1).select(
            lit(self.commit_count()).cast("long").alias(COMMIT_COLUMN),
            lit(write_id).cast("long").alias("write_id"),
            lit(label).alias("label"),
        )
        self._database.append(commit_df, self._commits_name)

    def _commits(self) -> DataFrame:
        return self._database.scan(self._commits_name)

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self._database.spark.range(0).select(null_columns)

    @staticmethod
    def _numbered(df: DataFrame, write_id: int) -> DataFrame:
        """Add `write_id` and `row_no`, sorting first so row numbers are stable across task retries."""
        return df.sortWithinPartitions(df.columns).withColumns(
            {
                "write_id": lit(write_id).cast("long"),
                "row_no": monotonically_increasing_id(),
            }
        )
