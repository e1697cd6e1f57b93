"""Streaming sink tables with exactly-once micro-batch writes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.commits import CommitLog

FAN_IN = 16


class StreamTable:
    """A merge-on-read table whose write cost scales with the batch size rather than the table size.

    ``merge`` reduces any mix of new rows and its own earlier output to the current rows; by default, all rows are
    kept. Compaction is tiered: every ``fan_in`` batches are merged into one run, every ``fan_in`` such runs into a
    larger one, and so on. A reader therefore needs fewer than ``fan_in`` runs per level, and a row is rewritten once
    per level. Runs are looked up by their first and last batch id, which avoids listing the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = FAN_IN,
    ):
        self._spark = spark
        self._path = path
        self._merge = merge
        self._fan_in = fan_in

    def _run(self, end: int, length: int = 1) -> CommitLog:
        """Return the commit log of the run covering batch ids ``[end - length, end)``."""
        return CommitLog(self._spark, f"{self._path}/batches-{end - length}-{end - 1}")

    def _lengths_ending_at(self, end: int) -> list[int]:
        return [
            length
            for level in range(end.bit_length())
            if end % (length := self._fan_in**level) == 0
        ]

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch and compact any runs it completes. Replaying a batch after a restart is idempotent."""
        end = batch_id + 1
        if self._run(end + 1).latest():
            raise RuntimeError(
                f"{self._path} is ahead of its stream. Was the checkpoint replaced?"
            )
        if batch_id and not self._run(batch_id).latest():
            raise RuntimeError(
                f"{self._path} lacks batch {batch_id - 1}. Was the table replaced?"
            )
        if self._run(end).latest():
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.save(format="noop", mode="append")
        for length in self._lengths_ending_at(end):
            if not self._run(end, length).latest():
                merged = (
                    self._merge(batch_df)
                    if length == 1
                    else self._between(end - length, end)
                )
                with self._run(end, length).commit() as commit:
                    merged.write.parquet(commit.folder)

    def _between(self, start: int, end: int) -> DataFrame:
        folders = []
        while end > start:
            candidate_runs = (
                (length, self._run(end, length).latest())
                for length in reversed(self._lengths_ending_at(end))
            )
            length, commit = next(run for run in candidate_runs if run[1])
            folders.append(commit.folder)
            end -= length
        return self._merge(self._spark.read.parquet(*folders))

    def read(self) -> DataFrame:
        """Return the merged rows as of the last completed batch, located by exponential search."""
        upper_bound = 1
        while self._run(upper_bound).latest():
            upper_bound *= 2
        batch_count = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda end: not self._run(end).latest(),
        )
        if not batch_count:
            raise FileNotFoundError(f"No batch has reached {self._path} yet.")
        return self._between(0, batch_count)
