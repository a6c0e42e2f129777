"""Resolve the locations in a job's configuration to tables and topics."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

from pyspark.sql import SparkSession

from feedlens.sources.database import Database, get_session_jdbc_options
from feedlens.sources.tables import FileTable, Table
from feedlens.sources.topics import FileTopics, KafkaTopics, Topics

_DATABASE_PREFIX = "db:"
_KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class Connections:
    """Spark JDBC options (including `url`) and Kafka options. Both may contain credentials."""

    spark: SparkSession
    database_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, path: Path | None) -> Self:
        """Load options from the `[database]` and `[kafka]` sections of an optional TOML file."""
        config = tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
        database_options = get_session_jdbc_options(spark) | config.get("database", {})
        return cls(spark, database_options, config.get("kafka", {}))

    def database(self) -> Database:
        if "url" not in self.database_options:
            raise ValueError("The connection settings have no `url` under [database].")
        return Database(self.spark, self.database_options["url"], self.database_options)

    def table(self, location: str) -> Table:
        """Return a database table for `db:NAME`, or a file-backed table for a directory path."""
        if location.startswith(_DATABASE_PREFIX):
            return self.database().table(location.removeprefix(_DATABASE_PREFIX))
        return FileTable(self.spark, location)

    def topics(self, location: str) -> Topics:
        """Return Kafka topics for `kafka://HOST:PORT,...`, or file-backed topics for a path."""
        if location.startswith(_KAFKA_PREFIX):
            return KafkaTopics(
                self.spark, location.removeprefix(_KAFKA_PREFIX), self.kafka_options
            )
        return FileTopics(self.spark, location)
