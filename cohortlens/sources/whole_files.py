"""Read directories as one row per file. Every non-hidden file produces a row, so none is silently dropped."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lower, regexp_extract, when, xxhash64

# Config key for a regex whose first capture group extracts the league from a workbook's file name stem.
LEAGUE_PATTERN_SETTING = "spark.cohortlens.workbooks.leaguePattern"

_FILE_NAME = "substring_index(path, '/', -1)"
_STEM = rf"regexp_replace({_FILE_NAME}, r'(?i)\.[^.]*(\.gz)?$', '')"


def read_binary_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the ``path``, ``length`` and ``content`` of all non-empty files. Content is read only if selected."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def get_listing_fingerprint(spark: SparkSession, path: str | list[str]) -> int | None:
    """Return a hash that changes when a file under the paths is added, removed or modified."""
    return (
        read_binary_files(spark, path)
        .selectExpr("bit_xor(xxhash64(path, length, modificationTime))")
        .first()[0]
    )


def _split_by_suffix(
    spark: SparkSession, path: str | list[str], suffix: str
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty files matching ``suffix`` (case-insensitive), and the ``path`` of every other file.

    Spark skips empty files when scanning, so their paths are taken from its input file listing.
    """
    files = read_binary_files(spark, path)
    paths = pa.array(
        [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()],
        pa.string(),
    )
    matched = files.filter(lower("path").endswith(suffix)).select("path", "content")
    return matched, spark.createDataFrame(pa.table({"path": paths})).join(
        matched, "path", "left_anti"
    )


def season_documents(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read plain or gzipped JSON files named after their school. Empty, corrupt and unsupported files have no body."""
    matched, unmatched = _split_by_suffix(spark, path, ".json")
    reader = spark.read.options(
        pathGlobFilter="*.gz", recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    decompressed = reader.text(path, wholetext=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path", "value AS body"
    )
    files = matched.selectExpr("path", "string(content) AS body").union(
        unmatched.join(decompressed, "path", "left")
    )
    return files.selectExpr(
        "xxhash64(path) AS document_id", f"{_STEM} AS school", "body"
    )


def league_workbooks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read XLSX files, taking the league from the file name stem or its ``LEAGUE_PATTERN_SETTING`` match.

    Empty and non-XLSX files have null content.
    """
    matched, unmatched = _split_by_suffix(spark, path, ".xlsx")
    league = regexp_extract(
        expr(_STEM), spark.conf.get(LEAGUE_PATTERN_SETTING, "(?s)(.*)"), 1
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        xxhash64("path").alias("workbook_id"),
        when(league != "", league).otherwise(expr(_STEM)).alias("league"),
        expr(_FILE_NAME).alias("file_name"),
        "content",
    )
