"""Folder operations on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A path resolved with the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName()
            for child in self._files.listStatus(self._location)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.createNewFile((self / name)._location)

    def create_until_exit(self) -> None:
        """Create the folder, which must not already exist, and register it for deletion on application exit."""
        self._create_new()
        self._files.deleteOnExit(self._location)

    @contextmanager
    def kept_on_failure(self) -> Iterator[HadoopFolder]:
        """Create the folder, which must not already exist, and delete it only if the block succeeds."""
        self._create_new()
        yield self
        self._files.delete(self._location, True)

    def _create_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
