"""Selecting, stacking and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType

from cohortlens.functions.literals import quoted


def numeric_columns(df: DataFrame) -> list[str]:
    """The names of the columns that hold numbers."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """The names of the columns that can hold NaN."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Turn NaN and infinities into null. A single one would otherwise spoil every sum and maximum it enters."""
    floating = {quoted(name) for name in floating_columns(df)}
    names = map(quoted, df.columns)
    return df.selectExpr(
        *(
            (
                f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"
                if name in floating
                else name
            )
            for name in names
        )
    )


def filter_latest_period(df: DataFrame, period: str) -> DataFrame:
    """The rows of the table's highest period. As a scalar subquery, the filter reaches the file scan."""
    return df.filter(col(period) == df.agg(F.max(period)).scalar())


def attach_totals(
    df: DataFrame, totals: Mapping[str, Column], over: DataFrame | None = None
) -> DataFrame:
    """Put table-wide aggregates of ``over`` (``df`` itself by default) on every row, without a shuffle of ``df``."""
    summary = (df if over is None else over).agg(
        struct(*(total.alias(name) for name, total in totals.items()))
    )
    return (
        df.withColumn("_totals", summary.scalar())
        .select("*", "_totals.*")
        .drop("_totals")
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats. A column that a table lacks is null in its rows."""
    return reduce(
        lambda top, bottom: top.unionByName(bottom, allowMissingColumns=True), tables
    )


def union_tagged(tables: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """:func:`union_all`, with each table's name in a first column ``tag``."""
    return union_all(
        table.select(lit(name).alias(tag), "*") for name, table in tables.items()
    )


def double_array_sql(columns: Iterable[str]) -> str:
    """A SQL array of the named columns, as doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def melt_slots(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per row and column: the column's position in ``columns`` (``slot``) and its ``value``.

    Unlike ``unpivot`` this carries no names, which keeps the long table cheap to hash and shuffle.
    """
    return df.selectExpr(
        *map(quoted, keep), f"posexplode({double_array_sql(columns)}) AS (slot, value)"
    )
