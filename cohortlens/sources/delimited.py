"""Read and write CSV files that have a header row and escape embedded quotes by doubling them."""

from __future__ import annotations

import re
import threading
import uuid
import warnings
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_csv,
    from_json,
    left,
    length,
    lit,
    lower,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from cohortlens.execution import default_settings, checkpoint, stored
from cohortlens.functions.literals import from_records, quoted, text_literal
from cohortlens.operators.ranking import number_rows
from cohortlens.operators.reshape import union_tagged
from cohortlens.operators.rollup import summarise
from cohortlens.sources import csv_records
from cohortlens.sources.whole_files import get_listing_fingerprint

ROW_ID_COLUMN = "row_id"

# Struct column that sorts rows in file order and includes the ``file_name``.
ORIGIN_COLUMN = "_origin"

# Set this to skip multiline detection: false assumes that no field contains a line break, and true reads each
# file in a single task.
MULTI_LINE_SETTING = "spark.cohortlens.csv.multiLine"

_DIALECT_OPTIONS = {"escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Unquoted empty fields are always null. A nullValue that never occurs in the data preserves quoted empty strings.
_READ_OPTIONS = {**_DIALECT_OPTIONS, "nullValue": uuid.uuid4().hex}

# Spark treats U+FFFF as the line separator when parsing a single record, so mask it with a placeholder.
_LINE_END = "\uffff"
_LINE_END_MARK = uuid.uuid4().hex

# Candidate types for inference, narrowest first. Values must both cast successfully and match the pattern.
_TYPE_INFERENCE_PATTERNS = {
    "int": "",
    "bigint": "",
    "double": "",
    "boolean": r"(?i)\A(true|false)\z",
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "timestamp": r"\A\d{4}-\d\d-\d\d",
}

TABLE_CACHE_SIZE = 16
_read_lock = threading.Lock()


def column_name(header: str) -> str:
    """A header in lower case with underscores: ``Cost Per 30s Ad`` gives ``cost_per_30s_ad``."""
    return re.sub(r"\W+", "_", header.replace(".", "")).strip("_").lower()


def _with_origin(
    df: DataFrame, metadata_col: str, line_expr: str, *columns: Column | str
) -> DataFrame:
    origin_expr = f"struct({metadata_col}.file_path, {metadata_col}.file_block_start, {line_expr} AS line, {metadata_col}.file_name)"
    return df.select(*columns, expr(origin_expr).alias(ORIGIN_COLUMN))


def _read_with_native_reader(
    spark: SparkSession, paths: list[str], multi_line: bool | str
) -> DataFrame:
    """Read rows with Spark's built-in CSV reader, which does not split files in multiline mode."""
    reader = spark.read.options(
        header=True, enforceSchema=False, recursiveFileLookup=True, **_READ_OPTIONS
    )
    if any("\\" in path for path in paths):
        # Supply the schema, as Spark would treat escaped paths as globs when reading the header in multiline mode.
        reader = reader.schema(
            spark.read.csv(paths, header=True, **_READ_OPTIONS).schema
        )
    return _with_origin(
        reader.csv(paths, multiLine=multi_line),
        "_metadata",
        "monotonically_increasing_id()",
        "*",
    )


def _read_reassembled_rows(
    layout: csv_records.CsvLayout, headers: Sequence[str]
) -> DataFrame:
    """Reassemble rows from file splits. They are parsed once and materialised so that later scans can prune columns."""
    text = expr(r"IF(crlf, replace(string(text), '\r\n', '\n'), string(text))")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    schema_ddl = ", ".join(f"field_{index} string" for index in range(len(headers)))
    masked = replace(record, lit(_LINE_END), lit(_LINE_END_MARK))
    fields = when(
        record != "",
        from_csv(masked, schema_ddl, {**_READ_OPTIONS, "multiLine": "true"}),
    )
    is_complete = col("starts") & col("ends")
    fragment_columns = {
        "fields": when(is_complete, fields),
        "text": when(~is_complete, col("text")),
    }
    fragments_df = stored(
        csv_records.pieces(layout).withColumns(fragment_columns), "csv"
    )
    cross_split_df = checkpoint(
        csv_records.merge_cross_split_records(
            fragments_df.filter(~is_complete)
        ).withColumn("fields", fields)
    )
    records_df = fragments_df.unionByName(
        cross_split_df, allowMissingColumns=True
    ).filter("fields IS NOT NULL")

    # A split has fewer lines than bytes, so the position increases within a file. The broadcast has one row per file.
    file_path = col("origin.file_path")
    position = col("origin.file_block_start") + col("line")
    header_positions_df = broadcast(
        checkpoint(
            records_df.groupBy(file_path.alias("file")).agg(
                F.min(position).alias("first_place")
            )
        )
    )
    is_header = (file_path == col("file")) & (position == col("first_place"))
    if (
        records_df.join(header_positions_df, is_header)
        .select(lower(to_json("fields")))
        .distinct()
        .count()
        > 1
    ):
        raise ValueError("The CSV files do not all have the same header.")
    output_columns = (
        replace(f"fields.field_{index}", lit(_LINE_END_MARK), lit(_LINE_END)).alias(
            header
        )
        for index, header in enumerate(headers)
    )
    return _with_origin(
        records_df.join(header_positions_df, is_header, "left_anti"),
        "origin",
        "line",
        *output_columns,
    )


@lru_cache(TABLE_CACHE_SIZE)
def _read_rows_cached(
    spark: SparkSession, paths: tuple[str, ...], version: int | None
) -> DataFrame:
    """Read with the cheapest reader that splits and parses the files correctly. ``version`` is only a cache key."""
    # Fix the partition count: by default splits depend on the core count, which can change between the two passes.
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        layout = csv_records.detect_layout(spark, list(paths))
        native_df = _read_with_native_reader(spark, list(paths), layout.spans_lines)
        if layout.spans_lines and layout.is_split and not layout.has_bare_returns:
            return _read_reassembled_rows(layout, native_df.columns[:-1])
        return native_df


def read_text_rows(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all CSV files under ``path`` as string columns plus ``ORIGIN_COLUMN``. The files must share a header.

    Large files are split across tasks, even if fields contain line breaks. Multiline detection is cached, so repeated
    reads of a table skip that pass as long as its files are unchanged.
    """
    paths = [path] if isinstance(path, str) else path
    if multi_line := spark.conf.get(MULTI_LINE_SETTING, None):
        return _read_with_native_reader(spark, paths, multi_line)
    version = get_listing_fingerprint(spark, paths)
    with _read_lock:
        return _read_rows_cached(spark, tuple(paths), version)


def read_csv(
    spark: SparkSession, path: str | list[str], infer_types: bool = True
) -> DataFrame:
    """Read with :func:`read_text_rows` and optionally infer each column's narrowest type, falling back to string."""
    df = read_text_rows(spark, path).drop(ORIGIN_COLUMN)
    if not infer_types:
        return df

    def build_type_inference_expr(name: str) -> str:
        when_clauses = (
            f"WHEN every(nvl2({name}, try_cast({name} AS {data_type}) IS NOT NULL AND {name} RLIKE r'{pattern}', NULL))"
            f" THEN '{data_type}'"
            for data_type, pattern in _TYPE_INFERENCE_PATTERNS.items()
        )
        return f"CASE {' '.join(when_clauses)} ELSE 'string' END"

    columns = [quoted(name) for name in df.columns]
    inferred_types = df.selectExpr(*map(build_type_inference_expr, columns)).first()
    return df.selectExpr(
        *(
            f"try_cast({name} AS {data_type}) AS {name}"
            for name, data_type in zip(columns, inferred_types)
        )
    )


class CsvTable:
    """A CSV-backed table with an expected ``schema``.

    Headers are matched to columns by ``column_mapping`` or :func:`column_name`, regardless of order. A missing column
    uses its SQL expression in ``defaults``, and a missing ``row_id`` is generated by numbering the rows in file order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: StructType,
        column_mapping: Mapping[str, str] | None = None,
        defaults: Mapping[str, str] | None = None,
    ):
        self._path = path
        self._raw = read_text_rows(spark, path)
        self._given = self._raw.columns[:-1]
        self._types = {field.name: field.dataType.simpleString() for field in schema}
        headers = {
            (column_mapping or {}).get(header, column_name(header)): quoted(header)
            for header in self._given
        }
        self._headers = {
            name: header for name, header in headers.items() if name in self._types
        }
        if not self._headers:
            raise ValueError(f"{path} has none of the columns {schema.names}.")
        self._texts = {**(defaults or {}), **self._headers}
        self._absent = [
            name
            for name in schema.names
            if name not in self._texts and name != ROW_ID_COLUMN
        ]

    def rows(self, first_row_id: int = 1) -> DataFrame:
        """Return the rows cast to the schema. Failed casts become null; missing columns are null and emit a warning."""
        if self._absent:
            warnings.warn(
                f"{self._path} lacks the columns {', '.join(self._absent)}.",
                stacklevel=2,
            )
        source_exprs = dict.fromkeys(self._types, "NULL") | self._texts
        cast_exprs = [
            f"{_cast_expr(source_exprs[name], data_type)} AS {quoted(name)}"
            for name, data_type in self._types.items()
        ]
        if ROW_ID_COLUMN in self._headers or ROW_ID_COLUMN not in self._types:
            return self._raw.selectExpr(*cast_exprs)
        typed_df = self._raw.selectExpr(*cast_exprs, ORIGIN_COLUMN)
        return number_rows(
            typed_df, [ORIGIN_COLUMN], name=ROW_ID_COLUMN, start=first_row_id
        ).drop(ORIGIN_COLUMN)

    def problems(self) -> DataFrame:
        """Report nulls in :meth:`rows` that do not come from blank cells, by ``problem`` and ``column_name``.

        Failed casts appear as 'unreadable_cells', with a count in ``cells`` and an ``example``. A misspelt header
        appears as both an 'absent_column' and an 'unknown_column'.
        """
        cast_failure_exprs = ", ".join(
            f"{text_literal(name)}, IF({_cast_expr(header, self._types[name])} IS NULL, {header}, NULL)"
            for name, header in self._headers.items()
        )
        cells_df = self._raw.selectExpr(
            f"stack({len(self._headers)}, {cast_failure_exprs}) AS (column_name, cell)"
        )
        unknown_headers = [
            header
            for header in self._given
            if quoted(header) not in self._headers.values()
        ]
        aggregations = {"cells": "count(*)", "example": "min(cell)"}
        problems_by_type = {
            "unreadable_cells": summarise(
                cells_df.filter("trim(cell) != ''"), ["column_name"], aggregations
            ),
            "absent_column": from_records(
                cells_df.sparkSession, zip(self._absent), "column_name string"
            ),
            "unknown_column": from_records(
                cells_df.sparkSession, zip(unknown_headers), "column_name string"
            ),
        }
        return union_tagged(problems_by_type, "problem")


def _cast_expr(source_expr: str, data_type: str) -> str:
    if data_type in ("int", "bigint"):
        # Spreadsheets add thousands separators, and notebook tools write 7 as 7.0 when a column contains nulls.
        cleaned_expr = rf"regexp_replace({source_expr}, r',(?=\d\d\d)|\.0*$', '')"
        return f"coalesce(try_cast({source_expr} AS {data_type}), try_cast({cleaned_expr} AS {data_type}))"
    return f"try_cast({source_expr} AS {data_type})"


def _get_nested_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, preserving surrounding whitespace and serialising nested columns as JSON."""
    serialised_df = df.withColumns(
        {name: to_json(quoted(name)) for name in _get_nested_columns(df.schema)}
    )
    serialised_df.write.csv(
        path,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT_OPTIONS,
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, parsing nested columns from JSON."""
    nested_columns = _get_nested_columns(schema)
    csv_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in nested_columns
                else field
            )
            for field in schema
        ]
    )
    df = spark.read.csv(
        path,
        csv_schema,
        header=True,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        **_READ_OPTIONS,
    )
    return df.withColumns(
        {
            name: from_json(quoted(name), schema[name].dataType)
            for name in nested_columns
        }
    )
