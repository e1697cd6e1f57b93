"""Publish a job's output tables atomically.

Each run writes one release, ``<output>/<number>-<id>/<table>``, which supersedes the previous release on commit.
Readers never see partial output or a mix of two runs, and a rerun cannot duplicate rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.execution import MAX_CONCURRENT_ACTIONS, new_scratch_path
from cohortlens.sources.commits import CommitLog
from cohortlens.sources.delimited import read_exported_csv, write_csv
from cohortlens.sources.filesystem import Location

MANIFEST_FILE = "_manifest.json"

Table = DataFrame | Callable[[], DataFrame]

_WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "parquet": lambda df, path: df.write.parquet(path),
    "json": lambda df, path: df.write.json(path, ignoreNullFields=False),
    "csv": write_csv,
}
FILE_FORMATS = tuple(_WRITERS)


class Release:
    """The named output tables of a single run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _manifest(self) -> dict[str, dict]:
        return json.loads(Location(self.spark, f"{self.folder}/{MANIFEST_FILE}").read())

    def names(self) -> list[str]:
        return sorted(self._manifest())

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table using the format and schema recorded in the manifest."""
        entry = self._manifest()[name]
        schema = StructType.fromJson(entry["schema"])
        if entry["format"] == "csv":
            return read_exported_csv(self.spark, self.path(name), schema)
        return self.spark.read.load(self.path(name), entry["format"], schema)


class ReleaseWriter(Release):
    """Writer for an uncommitted release. Tables are computed concurrently in background threads."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str,
        pool: ThreadPoolExecutor,
    ):
        super().__init__(spark, folder)
        self._file_format = file_format
        self._pool = pool
        self._pending: list[Future] = []
        self._written: dict[str, dict] = {}

    def _manifest(self) -> dict[str, dict]:
        return self._written

    def _save(self, name: str, table: Table, file_format: str) -> None:
        df = table if isinstance(table, DataFrame) else table()
        _WRITERS[file_format](df, self.path(name))
        self._written[name] = {"format": file_format, "schema": df.schema.jsonValue()}

    def write(self, name: str, table: Table, file_format: str | None = None) -> None:
        """Write a table asynchronously. If ``table`` is a callable, it is also evaluated in the background thread."""
        save = inheritable_thread_target(self.spark)(self._save)
        self._pending.append(
            self._pool.submit(save, name, table, file_format or self._file_format)
        )

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table synchronously and read it back, so that downstream steps do not recompute it."""
        self._save(name, table, self._file_format)
        return self.read(name)

    def finish(self) -> None:
        """Wait for all pending writes, raising the first failure, then write the manifest."""
        for future in self._pending:
            future.result()
        Location(self.spark, f"{self.folder}/{MANIFEST_FILE}").create(
            json.dumps(self._written)
        )


@contextmanager
def publish(
    spark: SparkSession, output: str | None, file_format: str = "parquet"
) -> Iterator[ReleaseWriter]:
    """Write a new release under ``output``, or in the shared scratch directory. It is readable after the block exits."""
    with CommitLog(
        spark, output or new_scratch_path(spark, "release")
    ).commit() as commit:
        pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        try:
            writer = ReleaseWriter(spark, commit.folder, file_format, pool)
            yield writer
            writer.finish()
        finally:
            pool.shutdown(cancel_futures=True)


def get_latest_release(spark: SparkSession, output: str) -> Release:
    """Return the latest committed release under ``output``."""
    latest = CommitLog(spark, output).latest()
    if latest is None:
        raise FileNotFoundError(f"No complete release under {output}.")
    return Release(spark, latest.folder)
