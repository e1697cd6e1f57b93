"""Read JSON tables stored as JSON Lines or as multiline arrays of records.

Spark splits JSON Lines files across tasks, but reads each multiline file in a single task. Because a JSON string
cannot contain a line break, each line's opening and closing braces can be counted independently. A cumulative sum over
a file's splits gives the nesting depth at the start of each split, and a record ends wherever the depth returns to
zero. Each split then assembles its own records, and only its first and last fragments are merged across splits.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cohortlens.execution import checkpoint, stored
from cohortlens.functions.json_parsing import is_object
from cohortlens.functions.literals import from_records, quoted
from cohortlens.operators.ranking import number_rows
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import summarise
from cohortlens.sources.delimited import TABLE_CACHE_SIZE, ROW_ID_COLUMN
from cohortlens.sources.whole_files import get_listing_fingerprint

# Sort keys that put records in file order.
FILE_ORDER = ["file", "split", "place"]

_MAX_EXAMPLE_LENGTH = 80

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Match through the next closing brace, or up to the next opening brace. Braces inside strings are ignored.
_UP_TO_CLOSING_BRACE = rf'(?:[^"}}]++|{_STRING_PATTERN}|")*+\}}?'
_UP_TO_OPENING_BRACE = rf'(?:[^"{{]++|{_STRING_PATTERN}|")*+'
# Match any character other than a record separator (whitespace, comma or square bracket).
_CONTENT_PATTERN = r"[^\s,\[\]]"

# Notebook tools write unquoted NaN and Infinity, so accept them rather than dropping the record.
_IS_RECORD = is_object("text", allow_non_finite=True)

_CONCAT_TEXT_EXPR = (
    r"array_join(sort_array(collect_list(struct(split, place, text))).text, '\n')"
)


def _split_into_fragments(lines: DataFrame) -> DataFrame:
    """Split lines after each closing brace and add ``step``, the fragment's net change in nesting depth."""
    open_count_expr = f"length(regexp_replace(text, r'{_UP_TO_OPENING_BRACE}', ''))"
    return (
        lines.selectExpr(
            "file",
            "split",
            f"explode(regexp_extract_all(text, r'{_UP_TO_CLOSING_BRACE}', 0)) AS text",
        )
        .filter("text != ''")
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS place",
            f"{open_count_expr} - int(endswith(text, '}}')) AS step",
        )
    )


def _merge_within_splits(fragments: DataFrame) -> DataFrame:
    """Concatenate each split's fragments up to each record boundary (``ends``). Broadcasts one row per split."""
    split_depths = summarise(
        fragments, ["file", "split"], {"step": "sum(step)"}
    ).selectExpr(
        "file",
        "split",
        "sum(step) OVER (PARTITION BY file ORDER BY split) - step AS first_depth",
    )
    running_window = "OVER (PARTITION BY file, split ORDER BY place)"
    numbered = (
        fragments.join(broadcast(split_depths), ["file", "split"])
        .selectExpr(
            "*",
            f"endswith(text, '}}') AND first_depth + sum(step) {running_window} <= 0 AS ends",
        )
        .selectExpr("*", f"count_if(ends) {running_window} - int(ends) AS run")
    )
    return summarise(
        numbered,
        ["file", "split", "run"],
        {"place": "min(place)", "ends": "any(ends)", "text": _CONCAT_TEXT_EXPR},
    )


def _merge_across_splits(runs: DataFrame) -> DataFrame:
    """Merge the splits' first and last runs into records. An unterminated record is truncated for error reporting."""
    numbered = runs.selectExpr(
        "*",
        "count_if(ends) OVER (PARTITION BY file ORDER BY split, run) - int(ends) AS record",
    )
    text = expr(
        f"IF(any(ends) OVER (PARTITION BY file, record), text, left(text, {_MAX_EXAMPLE_LENGTH}))"
    )
    measures = {"first": "min(struct(split, place))", "text": _CONCAT_TEXT_EXPR}
    return summarise(
        numbered.withColumn("text", text), ["file", "record"], measures
    ).select("file", "first.*", "text")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble ``lines`` into records and drop the separators. Any other text between records gets its own row."""
    runs = _merge_within_splits(stored(_split_into_fragments(lines), "json-pieces"))
    is_complete = expr("ends AND run > 0")
    merged = (
        runs.filter(is_complete)
        .select(*FILE_ORDER, "text")
        .unionByName(_merge_across_splits(runs.filter(~is_complete)))
    )
    return (
        merged.selectExpr(
            "*", f"regexp_extract(text, r'{_UP_TO_OPENING_BRACE}', 0) AS lead"
        )
        .selectExpr(
            *FILE_ORDER, "explode(array(lead, substr(text, length(lead) + 1))) AS text"
        )
        .filter(col("text").rlike(_CONTENT_PATTERN))
    )


@lru_cache(TABLE_CACHE_SIZE)
def _read_records_cached(
    spark: SparkSession, paths: tuple[str, ...], version: int | None
) -> DataFrame:
    """Read records, detecting JSON Lines or multiline layout per file. ``version`` is only used as a cache key."""
    raw_lines = spark.read.text(list(paths), recursiveFileLookup=True)
    lines = raw_lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    )
    lines = lines.filter(col("text").rlike(r"\S"))
    layouts = summarise(
        lines,
        ["file"],
        {"by_line": r"2 * count_if(text RLIKE r'(?s)\A\s*\{.*\}\s*\z') >= count(*)"},
    )
    multiline_files = checkpoint(layouts.filter("NOT by_line").select("file"))
    line_exprs = ("file", "split", "monotonically_increasing_id() AS place", "text")
    if multiline_files.isEmpty():
        return lines.selectExpr(*line_exprs)
    # Broadcast because a shuffle would lose line order. Like the scan's file listing, this has at most one row per file.
    multiline_files = broadcast(multiline_files)
    assembled = stored(
        _assemble_records(lines.join(multiline_files, "file", "left_semi")),
        "json-records",
    )
    return (
        lines.join(multiline_files, "file", "left_anti")
        .selectExpr(*line_exprs)
        .unionByName(assembled)
    )


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the raw ``text`` and ``FILE_ORDER`` columns of every record under the paths, including malformed ones.

    A file is treated as JSON Lines if at least half of its lines look like records, so a corrupt line affects no
    others. In a multiline file, a missing closing brace turns the rest of the file into one malformed record. Multiline
    records are assembled once and reused until the files change. A single line is always read by a single task.
    """
    paths = [path] if isinstance(path, str) else path
    return _read_records_cached(
        spark, tuple(paths), get_listing_fingerprint(spark, paths)
    )


class JsonTable:
    """Reader for JSON files with an expected ``schema``. Keys must match the column names exactly."""

    def __init__(self, spark: SparkSession, path: str | list[str], schema: StructType):
        self._spark = spark
        self._schema = schema
        self._records = read_records(spark, path)
        self._valid = self._records.filter(_IS_RECORD).withColumn(
            "typed", from_json("text", schema)
        )

    def rows(self, first_row: int = 1) -> DataFrame:
        """Return valid records, with unparseable values as null. If none has a ``row_id``, assign it in file order."""
        typed = self._valid.select(struct(*FILE_ORDER).alias("_order"), "typed.*")
        if (
            ROW_ID_COLUMN in self._schema.names
            and typed.filter(f"{ROW_ID_COLUMN} IS NOT NULL").isEmpty()
        ):
            typed = number_rows(typed, ["_order"], name=ROW_ID_COLUMN, start=first_row)
        return typed.select(*map(quoted, self._schema.names))

    def problems(self) -> DataFrame:
        """Report data dropped by :meth:`rows`, as for a CSV table. 'unreadable_records' are counted in ``cells``."""
        names = self._schema.names
        null_columns = array(
            *(when(col("typed")[name].isNull(), name) for name in names)
        ).alias("nulls")
        entries = explode(from_json("text", "map<string, string>")).alias(
            "column_name", "cell"
        )
        invalid_cell_expr = f"IF(array_contains(nulls, column_name) AND trim(cell) != '', left(cell, {_MAX_EXAMPLE_LENGTH}), NULL)"
        measures = {
            "cells": f"count({invalid_cell_expr})",
            "example": f"min({invalid_cell_expr})",
        }
        observed = summarise(
            self._valid.select(null_columns, entries), ["column_name"], measures
        )
        declared = from_records(
            self._spark, zip(names), "column_name string"
        ).withColumn("is_declared", lit(True))
        problem_expr = """CASE WHEN is_declared IS NULL THEN 'unknown_column' WHEN cells IS NULL THEN 'absent_column'
            WHEN cells > 0 THEN 'unreadable_cells' END AS problem"""
        columns = observed.join(declared, "column_name", "full").filter(
            f"cells >= 0 OR column_name != '{ROW_ID_COLUMN}'"
        )
        columns = columns.selectExpr(
            problem_expr, "column_name", "nullif(cells, 0) AS cells", "example"
        )
        unreadable = self._records.filter(f"NOT {_IS_RECORD}").selectExpr(
            "'unreadable_records' AS problem",
            "count(*) AS cells",
            f"min(left(text, {_MAX_EXAMPLE_LENGTH})) AS example",
        )
        return union_all(
            [columns.filter("problem IS NOT NULL"), unreadable.filter("cells > 0")]
        )
