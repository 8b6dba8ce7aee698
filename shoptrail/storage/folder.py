"""Directory operations for any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """Thin wrapper for Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def make(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def rename_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.location} to {target.location}")
