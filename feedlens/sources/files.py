"""File system operations that DataFrame readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(root).toString()

    @staticmethod
    def temporary(spark: SparkSession, path: str) -> "TemporaryFolder":
        """Create a directory that is deleted on application exit. It must not already exist."""
        return TemporaryFolder(spark, path)

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is on a locally mounted file system, not HDFS or an object store."""
        return self.uri.startswith("file:")

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, then rename it to `name` if the block succeeds."""
        staging_name = f"_pending/{uuid.uuid4().hex}"
        yield self.path(staging_name)
        self.rename(staging_name, name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def is_folder(self, name: str) -> bool:
        return self._files.getFileStatus(self._resolve(name)).isDirectory()

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if len(statuses) else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def make(self, name: str) -> None:
        self._files.mkdirs(self._resolve(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        source = self._resolve(name)
        target = self._resolve(new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Cannot rename {self.path(name)} to {self.path(new_name)}.")

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a text file, which must not already exist."""
        with self.publishing(name) as staging_path:
            with closing(
                self._files.create(self._hadoop_path(staging_path), False)
            ) as stream:
                stream.write(text.encode())

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))

    def _matches(self, pattern: str):
        return self._files.globStatus(self._resolve(pattern)) or []


class TemporaryFolder(Folder):
    """A directory newly created by this application, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists("."):
            raise FileExistsError(self.uri)
        self.make(".")
        self._files.deleteOnExit(self._resolve("."))

    def remove(self) -> None:
        self._files.delete(self._resolve("."), True)
        self._files.cancelDeleteOnExit(self._resolve("."))
