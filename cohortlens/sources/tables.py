"""Locate and read the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.reshape import nullify_non_finite, union_tagged
from cohortlens.sources import whole_files
from cohortlens.sources.delimited import CsvTable, column_name, read_csv
from cohortlens.sources.filesystem import Location
from cohortlens.sources.json_records import JsonTable
from cohortlens.sources.release import ReleaseWriter
from cohortlens.sources.schemas import CSV_DEFAULTS, CSV_HEADERS, SCHEMAS

# A directory containing each table as <name>.parquet, <name>.csv or <name>/, or a mapping of table names to paths.
Source = str | Mapping[str, str]

FORMATS = ("parquet", "csv", "json", "xlsx")

# Readers for tables that can also be loaded as one row per file, keyed by table name and format.
_WHOLE_FILE_READERS = {
    ("season_documents", "json"): whole_files.season_documents,
    ("league_workbooks", "xlsx"): whole_files.league_workbooks,
}


def locate_table(spark: SparkSession, source: Source, name: str) -> tuple[str, str]:
    """Return a table's path and format. The format is inferred from the path's suffix, or else from its files."""
    if isinstance(source, Mapping):
        if name not in source:
            raise FileNotFoundError(f"No path is given for table {name}.")
        path = str(source[name]).rstrip("/")
    else:
        candidates = [f"{source}/{name}{suffix}" for suffix in (".parquet", ".csv", "")]
        path = next(
            (
                candidate
                for candidate in candidates
                if Location(spark, candidate).exists()
            ),
            None,
        )
        if path is None:
            raise FileNotFoundError(
                f"Table {name} is at none of {', '.join(candidates)}."
            )
    return (
        path,
        _infer_format_from_suffix(path)
        or _infer_format_from_directory(spark, path)
        or "parquet",
    )


def _infer_format_from_suffix(name: str) -> str | None:
    suffix = name.lower().removesuffix(".gz").rpartition(".")[2]
    return suffix if suffix in FORMATS else None


def _infer_format_from_directory(spark: SparkSession, path: str) -> str | None:
    """Return the format of the first recognised file in a directory, falling back to its subdirectories."""
    directory = Location(spark, path)
    if not directory.exists() or not directory.is_folder():
        return None
    names = directory.names()
    formats = chain(
        map(_infer_format_from_suffix, names),
        (_infer_format_from_directory(spark, f"{path}/{name}") for name in names),
    )
    return next(filter(None, formats), None)


def _get_text_reader(
    spark: SparkSession, name: str, path: str | list[str], file_format: str
) -> CsvTable | JsonTable | None:
    """Return the reader for a table of CSV or JSON records, which may be malformed, or None for any other table."""
    if file_format == "csv":
        return CsvTable(
            spark, path, SCHEMAS[name], CSV_HEADERS.get(name), CSV_DEFAULTS.get(name)
        )
    if file_format == "json" and (name, file_format) not in _WHOLE_FILE_READERS:
        return JsonTable(spark, path, SCHEMAS[name])
    return None


def read_files(
    spark: SparkSession,
    name: str,
    path: str | list[str],
    file_format: str,
    first_row: int = 1,
) -> DataFrame:
    """Read some or all of a table's files. CSV and JSON rows without a ``row_id`` are numbered from ``first_row``."""
    if reader := _get_text_reader(spark, name, path, file_format):
        return reader.rows(first_row)
    if (name, file_format) in _WHOLE_FILE_READERS:
        return _WHOLE_FILE_READERS[name, file_format](spark, path)
    return spark.read.load(path, file_format, SCHEMAS[name])


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared schema, without cleaning its values."""
    return read_files(spark, name, *locate_table(spark, source, name))


def read_schemaless_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one of the ``SCHEMALESS_TABLES`` with the columns found in its files. CSV columns are read as strings."""
    path, file_format = locate_table(spark, source, name)
    if file_format != "csv":
        return spark.read.load(path, file_format)
    df = read_csv(spark, path, infer_types=False)
    return df.toDF(*map(column_name, df.columns))


def input_problems(
    spark: SparkSession, source: Source, *names: str
) -> DataFrame | None:
    """Report missing columns and unparseable values in the named tables. Return None if none is CSV or JSON."""
    readers = {
        name: _get_text_reader(spark, name, *locate_table(spark, source, name))
        for name in names
    }
    problems_by_table = {
        name: reader.problems() for name, reader in readers.items() if reader
    }
    return union_tagged(problems_by_table, "table_name") if problems_by_table else None


def publish_input_problems(release: ReleaseWriter, source: Source, *names: str) -> None:
    """Add :func:`input_problems` to a job's release, so that malformed input is not mistaken for missing values."""
    if (problems := input_problems(release.spark, source, *names)) is not None:
        release.write("input_problems", problems)


def load_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load a table for analysis with :func:`read_table`, replacing NaN and infinities with null."""
    return nullify_non_finite(read_table(spark, source, name))
