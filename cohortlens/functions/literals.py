"""Helpers for building Spark SQL identifiers, literals and small lookup tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, get, inline, lit
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its number of elements."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def name_at(names: Iterable[str], index_col: str) -> Column:
    """Look up a name by the zero-based index in ``index_col``."""
    return get(nested_literal(list(names), "array<string>"), index_col)


def from_records(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as weights or coefficients, without a Python worker."""
    names = StructType.fromDDL(schema).names
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, f"array<struct<{schema}>>"))
    )
