"""Byte-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Sampling would give only approximate boundaries, based on row counts. Instead, tasks count the exact bytes between
candidate keys (probes). If no probe is close enough to a target boundary, the histogram bin containing it is
subdivided, until all boundaries converge. These passes read only keys and sizes. The full rows are shuffled once.

A shard can be far too large for one task, so the same search also splits each shard into partitions. The histogram
gives the row offset of each splitter, so a shard's rows can be numbered consecutively without another pass.

Probes cannot separate rows with identical sort keys. When such rows prevent a boundary from converging, only those
rows are numbered, and the search is rerun with that number as the final tiebreaker in the key.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from cohortlens.execution import checkpoint
from cohortlens.functions.literals import nested_literal, quoted
from cohortlens.llm.rows import private_name
from cohortlens.operators.ranking import number_rows
from cohortlens.sources.commits import CommitLog

# A row's group, its sort value within the group, and a tiebreaker index among rows that share both.
SortKey = tuple[int, int, int]
_KEY_PARTS = ("group", "member", "repeat")

# At this limit, partitions grow in size instead. Each pass uses at most six probes per partition, plus the spares.
MAX_PARTITIONS = 2**15
_SPARE_PROBES = 512

# Allowed error for a splitter within a shard, as a fraction of the partition size. Only affects task balance.
_PARTITION_TOLERANCE = 0.25

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class SortSpec:
    """SQL expressions for a row's sort key (three bigints, nulls first) and its size.

    The default key is the text hash followed by the id, which randomizes corpus order and co-locates identical texts.
    """

    group: str = "xxhash64(coalesce(text, ''))"
    member: str = "doc_id"
    size: str = "coalesce(octet_length(text), 0) + 1L"
    repeat: str = "0"

    def key(self) -> Column:
        fields = zip(_KEY_PARTS, (self.group, self.member, self.repeat))
        return struct(
            *(
                expr(f"coalesce(bigint({sql}), {_LOWEST}L) AS {name}")
                for name, sql in fields
            )
        )


@dataclass(frozen=True)
class BalanceSettings:
    """Boundary tolerance as a fraction of the shard size, and the target bytes per sort task."""

    tolerance: float = 0.001
    part_bytes: int = 64 * 2**20


class HistogramBin(NamedTuple):
    """Statistics for the rows between two probes: key bounds, exact byte and row counts, and maximum row size."""

    low: SortKey
    high: SortKey
    bytes: int
    rows: int
    largest: int

    def probes(self, n_bins: int) -> Iterator[SortKey]:
        """Yield evenly spaced keys that subdivide the bin, on group boundaries if it spans multiple groups."""
        level = next(
            level
            for level, (low, high) in enumerate(zip(self.low, self.high))
            if low != high
        )
        first = self.low[level]
        last = self.high[level]
        padding = (_LOWEST,) * (len(self.low) - level - 1)
        for index in range(1, n_bins):
            yield *self.low[:level], first + 1 + (
                last - first
            ) * index // n_bins, *padding


class Splitters(NamedTuple):
    """The start key of each partition but the first, each partition's row offset, and the number of histogram passes.

    ``crowded`` lists the skewed keys, at most one per partition, whose duplicate rows keep a boundary out of tolerance.
    """

    keys: list[SortKey]
    rows_before: list[int]
    parts_per_shard: int
    passes: int
    crowded: list[SortKey]


def _rank(key: Column, bounds: Sequence[SortKey]) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``key``, using binary search."""
    fields = ", ".join(f"{name} bigint" for name in _KEY_PARTS)
    bounds_array = nested_literal(
        [dict(zip(_KEY_PARTS, bound)) for bound in bounds], f"array<struct<{fields}>>"
    )
    steps = nested_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(rank: Column, step: Column) -> Column:
        return when(get(bounds_array, rank + step - 1) <= key, rank + step).otherwise(
            rank
        )

    return aggregate(steps, lit(0), advance)


def _compute_histogram(
    sizes: DataFrame, probes: Sequence[SortKey]
) -> list[HistogramBin]:
    """Return the non-empty bins between ``probes``, in key order. Only partial aggregates are shuffled."""
    bounds = (
        struct(*(agg_fn(f"key.{name}") for name in _KEY_PARTS))
        for agg_fn in (F.min, F.max)
    )
    by_bin = sizes.withColumn("cell", _rank(col("key"), probes)).groupBy("cell")
    bin_stats = by_bin.agg(*bounds, F.sum("size"), count("*"), F.max("size")).collect()
    return [
        HistogramBin(tuple(low), tuple(high), *counts)
        for _, low, high, *counts in sorted(bin_stats)
    ]


def find_splitters(
    docs: DataFrame,
    n_shards: int,
    sort_spec: SortSpec = SortSpec(),
    balance: BalanceSettings = BalanceSettings(),
) -> Splitters:
    """Refine probes until every boundary is within tolerance, or as close as row granularity allows."""
    if not 1 <= n_shards <= MAX_PARTITIONS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_PARTITIONS}.")
    sizes = checkpoint(
        docs.select(
            sort_spec.key().alias("key"),
            expr(f"greatest(bigint({sort_spec.size}), 1) AS size"),
        )
    )
    bins, passes = _compute_histogram(sizes, []), 1
    if not bins:
        return Splitters([], [0] * n_shards, 1, passes, [])
    total_bytes = bins[0].bytes
    max_row_bytes = bins[0].largest
    partitions_per_shard = min(
        math.ceil(total_bytes / n_shards / balance.part_bytes),
        MAX_PARTITIONS // n_shards,
    )
    n_partitions = n_shards * partitions_per_shard

    while True:
        byte_offsets = list(
            accumulate((hist_bin.bytes for hist_bin in bins), initial=0)
        )
        nearest_edges, adjacent_keys, bins_to_refine, skewed_keys = (
            [],
            set(),
            Counter(),
            set(),
        )
        for partition in range(1, n_partitions):
            target = Fraction(total_bytes * partition, n_partitions)
            index = bisect_right(byte_offsets, target) - 1
            error, edge = min(
                (target - byte_offsets[index], index),
                (byte_offsets[index + 1] - target, index + 1),
            )
            max_error = (
                _PARTITION_TOLERANCE * total_bytes / n_partitions
                if partition % partitions_per_shard
                else balance.tolerance * total_bytes / n_shards
            )
            low, high = bins[index][:2]
            # Avoid splitting a group if the error is no greater than the largest row alone could cause.
            if error > max_error and (low[0] != high[0] or 2 * error > max_row_bytes):
                if low == high:
                    skewed_keys.add(low)
                else:
                    bins_to_refine[index] += 1
            nearest_edges.append(edge)
            adjacent_keys.update(hist_bin.low for hist_bin in bins[index : index + 2])
        if not bins_to_refine:
            row_offsets = list(
                accumulate((hist_bin.rows for hist_bin in bins), initial=0)
            )
            keys = [bins[edge].low for edge in nearest_edges if edge < len(bins)]
            return Splitters(
                keys,
                [row_offsets[edge] for edge in [0, *nearest_edges]],
                partitions_per_shard,
                passes,
                sorted(skewed_keys),
            )
        extra_probes = _SPARE_PROBES // len(bins_to_refine)
        new_probes = (
            probe
            for index, n_targets in bins_to_refine.items()
            for probe in bins[index].probes(4 * n_targets + extra_probes)
        )
        bins, passes = (
            _compute_histogram(sizes, sorted(adjacent_keys.union(new_probes))),
            passes + 1,
        )


def _with_duplicate_index(
    docs: DataFrame, sort_spec: SortSpec, skewed_keys: Sequence[SortKey], index_col: str
) -> DataFrame:
    """Add a tiebreaker column that can replace ``sort_spec.repeat`` and distinguishes rows sharing a skewed key."""
    bounds = [
        (group, member, limit)
        for group, member, _ in skewed_keys
        for limit in (_LOWEST, _HIGHEST)
    ]
    is_skewed = _rank(sort_spec.key(), sorted(set(bounds))) % 2 == 1
    sort_key = struct(
        sort_spec.key(), expr(sort_spec.size), monotonically_increasing_id()
    )
    skewed_df = checkpoint(
        docs.filter(is_skewed).select(sort_key.alias("place"), struct("*").alias("row"))
    )
    indexed_df = number_rows(skewed_df, ["place"], name=index_col).select(
        "row.*", index_col
    )
    return (
        docs.filter(~is_skewed)
        .withColumn(index_col, sort_spec.key()["repeat"])
        .unionByName(indexed_df)
    )


def shard(
    docs: DataFrame,
    n_shards: int,
    sort_spec: SortSpec = SortSpec(),
    balance: BalanceSettings = BalanceSettings(),
) -> DataFrame:
    """Assign each row of ``docs`` a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shards are range-partitioned by the sort key. Boundary error is at most the tolerance or half the largest row,
    whichever is greater, so one very long text can skew the shards and leave some empty. Groups, and rows with
    identical keys such as duplicates, are split only when needed to meet that bound. Null text is treated as empty,
    every row counts as at least one byte, and empty input returns no rows. Other columns are preserved, but existing
    ``shard`` and ``slot`` columns are replaced. Only the order of tied rows depends on the input partitioning.
    ``docs`` is scanned twice and shuffled once. Splitting tied rows takes up to four more scans, and one more
    shuffle of only those rows.
    """
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    key_col, partition_col, index_col = map(private_name, ("key", "part", "repeat"))
    splitters = find_splitters(docs, n_shards, sort_spec, balance)
    if splitters.crowded:
        docs, sort_spec = _with_duplicate_index(
            docs, sort_spec, splitters.crowded, index_col
        ), replace(sort_spec, repeat=index_col)
        splitters = find_splitters(docs, n_shards, sort_spec, balance)
    partitions_per_shard = splitters.parts_per_shard
    row_offsets = splitters.rows_before
    first_slots = [
        offset - row_offsets[index - index % partitions_per_shard]
        for index, offset in enumerate(row_offsets)
    ]
    keyed_df = docs.withColumn(key_col, sort_spec.key()).withColumn(
        partition_col, _rank(col(key_col), splitters.keys)
    )
    partitioned_df = keyed_df.repartitionById(
        len(row_offsets), partition_col
    ).sortWithinPartitions(f"{key_col}.group", f"{key_col}.member")
    slot = (
        get(nested_literal(first_slots, "array<bigint>"), partition_col)
        + monotonically_increasing_id() % _ROWS_PER_TASK
    )
    return partitioned_df.select(
        *passthrough_cols,
        expr(f"int({partition_col} DIV {partitions_per_shard}) AS shard"),
        slot.alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output: str) -> DataFrame:
    """Commit the result of :func:`shard` with one directory per shard and one file per partition, then read it back."""
    spark = sharded_df.sparkSession
    with CommitLog(spark, output).commit() as commit:
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(f"{commit.folder}/shards")
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(f"{commit.folder}/shards")
        .select(*map(quoted, sharded_df.columns))
    )
