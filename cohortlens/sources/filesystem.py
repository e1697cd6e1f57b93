"""Hadoop FileSystem wrappers for file operations that the DataFrame API lacks. None of them delete data."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return a directory's non-hidden entry names, a file's own name, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self, content: str | bytes = "") -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def read(self) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()
