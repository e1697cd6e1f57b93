"""Helpers for checkpointing, session configuration, broadcast hints and parallelism."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
BROADCAST_BYTES = 16 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_lock = threading.Lock()
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def is_local_master(master: str) -> bool:
    """Return whether the Spark master URL is ``local`` or ``local-cluster``."""
    return re.fullmatch(r"local(-cluster)?(\[.*\])?", master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, initialising it if needed.

    The path comes from ``spark.checkpoint.dir``. Only local sessions may leave it unset, in which case they
    use a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not is_local_master(master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} share."
        )
    temp_dir = tempfile.mkdtemp(prefix="cohortlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputation on reuse or executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``df`` like :func:`checkpoint`, but as Parquet for column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, unsetting each when the last context using it exits."""
    with _settings_lock:
        acquired = [
            name
            for name in settings
            if _setting_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in acquired:
            if not _setting_ref_counts[spark, name]:
                spark.conf.set(name, settings[name])
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for name in acquired:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its JSON size is small enough, avoiding a shuffle join."""
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return df.hint("broadcast") if size_bytes <= BROADCAST_BYTES else df


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions. This triggers no job for a file scan or checkpointed DataFrame."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpointed DataFrame if needed so that expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if partition_count(df) >= parallelism else df.repartition(parallelism)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
