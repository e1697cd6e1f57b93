"""Atomic writes that require no renames or deletes.

Each write goes to a new numbered directory and is committed by creating an empty marker file in it. An interrupted
write leaves a directory without a marker, which readers ignore and the next attempt does not reuse. Assumes a single
writer at a time. Cleanup of superseded directories is left to the storage retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortlens.sources.filesystem import Location

COMMIT_MARKER = "_COMMITTED"

_COMMIT_DIR_PATTERN = re.compile(r"(\d+)-[0-9a-f]{8}")


class Commit(NamedTuple):
    number: int
    folder: str


class CommitLog:
    """A log of sequentially numbered commits under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = str(root).rstrip("/")

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_DIR_PATTERN.fullmatch, Location(self._spark, self._root).names()
            ),
        )
        return sorted(
            (Commit(int(match[1]), f"{self._root}/{match[0]}") for match in matches),
            reverse=True,
        )

    def _is_complete(self, attempt: Commit) -> bool:
        return Location(self._spark, f"{attempt.folder}/{COMMIT_MARKER}").exists()

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over completed commits, newest first. Markers are checked lazily, so stopping early is cheap."""
        return filter(self._is_complete, self._attempts())

    def abandoned(self) -> list[str]:
        """Return the directory names of uncommitted writes."""
        return [
            attempt.folder.rpartition("/")[2]
            for attempt in self._attempts()
            if not self._is_complete(attempt)
        ]

    def latest(self) -> Commit | None:
        """Return the latest completed commit, or None if there is none."""
        return next(self.newest_first(), None)

    def folders(self) -> list[str]:
        """Return the directories of all completed commits."""
        return [commit.folder for commit in self.newest_first()]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Yield the next commit with a new directory path, and write its marker if the block exits without error."""
        latest = self.latest()
        commit_number = latest.number + 1 if latest else 1
        attempt = Commit(
            commit_number, f"{self._root}/{commit_number:06d}-{uuid.uuid4().hex[:8]}"
        )
        yield attempt
        Location(self._spark, f"{attempt.folder}/{COMMIT_MARKER}").create()
