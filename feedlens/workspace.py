"""The working directory for a job's tables, topics and checkpoints."""

from datetime import timedelta

from pyspark.sql import SparkSession

from feedlens.session import new_shared_folder
from feedlens.sources.files import Folder
from feedlens.sources.tables import FileTable
from feedlens.sources.topics import FileTopics
from feedlens.streaming.runner import StreamingQueryGroup


class Workspace:
    """A job's working directory. Pass the same `folder` again to resume.

    Omit it to use a new temporary directory, which is removed when the application ends.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or Folder.temporary(spark, new_shared_folder(spark)).uri

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, *partition_by: str) -> FileTable:
        return FileTable(self.spark, self.path(name), partition_by)

    def topics(self) -> FileTopics:
        return FileTopics(self.spark, self.path("topics"))

    def streams(self, duration: timedelta | None = None) -> StreamingQueryGroup:
        return StreamingQueryGroup(self.spark, self.path("checkpoints"), duration)
