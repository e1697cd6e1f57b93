"""Helpers for running Python on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import cohortlens
from cohortlens.execution import new_scratch_path
from cohortlens.sources.filesystem import Location

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays can be up to thirty times the size of the input text.
SLICE_BYTES = 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors once per application so that they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(cohortlens.__file__).parent
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = new_scratch_path(spark, "library") + ".zip"
        Location(spark, path).create(zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply a library function with ``mapInArrow``, then release unused Arrow memory because workers are reused."""

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Rebatch rows into non-empty batches with about ``size`` bytes of ``column``. Larger values are never split."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        end_offsets = buffered_bytes + np.cumsum(lengths)
        split_indices = (
            np.flatnonzero(end_offsets // size > (end_offsets - lengths) // size) + 1
        )
        for start, stop in pairwise([0, *split_indices]):
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer = []
        buffer += filter(len, [batch[split_indices.max(initial=0) :]])
        buffered_bytes = end_offsets[-1] % size
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(batches: Batches, key: str, target_rows: int) -> Batches:
    """Rebatch input sorted by the integer ``key`` to about ``target_rows`` per batch, keeping equal keys together."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and buffered_rows + last_group_start >= target_rows:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
            buffered_rows = 0
            batch = batch[last_group_start:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def hash_slots(columns: Iterable[np.ndarray], num_slots: int) -> np.ndarray:
    """Map each row of unsigned integer columns to a slot in ``[0, num_slots)`` using multiplicative hashing."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = (hashes ^ hashes >> 32 ^ column) * _GOLDEN_RATIO
    return ((hashes >> 32) * num_slots >> 32).view(np.int64)


def lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up the value for each of ``query_keys``, using ``default`` for those missing from ``keys``."""
    indices = pc.index_in(pa.array(query_keys), value_set=pa.array(keys)).fill_null(
        len(keys)
    )
    return np.append(values, default)[indices.to_numpy()]
