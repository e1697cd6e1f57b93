"""Helpers for starting streaming queries and reading a stored table as a stream."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cohortlens.execution import default_settings, is_local_master
from cohortlens.sources.commits import CommitLog
from cohortlens.sources.filesystem import Location
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Source, locate_table, read_files
from cohortlens.sources.whole_files import read_binary_files

MIN_BATCHES = 3

# Together these limit how much work is lost when a query is interrupted.
MAX_FILES_PER_BATCH = 4000
MAX_ROWS_PER_FILE = 250_000

# Without watermarks, state grows with the number of distinct keys. RocksDB keeps it on disk and uploads only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LANDING_MANIFEST = "_files.json"


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, which a query copies from the session at startup."""
    if not is_local_master(spark.sparkContext.master):
        return STATE_SETTINGS
    # Streaming queries open one state store per shuffle partition and never coalesce small partitions.
    return STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


def start_query(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    store: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's new or changed rows to ``sink``.

    The query triggers every ``interval`` if given. Otherwise it processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    )
    with default_settings(
        stream.sparkSession, _get_stream_settings(stream.sparkSession)
    ):
        return writer.start(checkpointLocation=f"{store}/checkpoint")


def _land_new_files(
    spark: SparkSession,
    source: Source,
    table_name: str,
    landing_log: CommitLog,
    min_batches: int,
) -> None:
    """Split source files not yet ingested into at least ``min_batches`` Parquet files.

    Source file sizes are recorded in the landing manifest.
    """
    path, file_format = locate_table(spark, source, table_name)
    manifests = [
        json.loads(Location(spark, f"{folder}/{_LANDING_MANIFEST}").read())
        for folder in landing_log.folders()
    ]
    ingested_sizes = {
        file: size for manifest in manifests for file, size in manifest["sizes"].items()
    }
    current_sizes = dict(
        read_binary_files(spark, path).select("path", "length").collect()
    )
    if changed_files := [
        file
        for file, size in current_sizes.items()
        if ingested_sizes.get(file, size) != size
    ]:
        raise RuntimeError(
            f"{changed_files[0]} has changed since it was read. Deliver new rows as new files."
        )
    new_file_sizes = {
        file: size for file, size in current_sizes.items() if file not in ingested_sizes
    }
    if manifests and not new_file_sizes:
        return
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", file) for file in new_file_sizes
    ]
    df = read_files(
        spark,
        table_name,
        escaped_paths or path,
        file_format,
        1 + sum(manifest["rows"] for manifest in manifests),
    )
    row_count = df.count()
    rows_per_file = min(max(math.ceil(row_count / min_batches), 1), MAX_ROWS_PER_FILE)
    with landing_log.commit() as commit:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(commit.folder)
        Location(spark, f"{commit.folder}/{_LANDING_MANIFEST}").create(
            json.dumps({"rows": row_count, "sizes": new_file_sizes})
        )


def _read_parquet_stream(
    spark: SparkSession, table_name: str, path: str, min_batches: int
) -> DataFrame:
    file_count = len(spark.read.schema(SCHEMAS[table_name]).parquet(path).inputFiles())
    files_per_batch = min(max(file_count // min_batches, 1), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_table_stream(
    spark: SparkSession,
    source: Source,
    table_name: str,
    store: str,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Read a table as a stream of at least ``min_batches`` micro-batches, provided it has enough files.

    Files added later are also picked up. A folder of Parquet files is streamed in place. For any other table, each
    run first lands the new files under ``store`` as Parquet. Uncommitted files from an interrupted run are skipped.
    """
    path, file_format = locate_table(spark, source, table_name)
    if file_format == "parquet" and Location(spark, path).is_folder():
        return _read_parquet_stream(spark, table_name, path, min_batches)
    landing_root = f"{store}/landing/{table_name}"
    landing_log = CommitLog(spark, landing_root)
    _land_new_files(spark, source, table_name, landing_log, min_batches)
    commit_folder = expr("element_at(split(_metadata.file_path, '/'), -2)")
    return _read_parquet_stream(
        spark, table_name, f"{landing_root}/*", min_batches
    ).filter(~commit_folder.isin(landing_log.abandoned()))
