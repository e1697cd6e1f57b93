"""Helpers for parsing numbers from strings and formatting display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    replace,
    substring_index,
    when,
)


def parse_digits(text: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits with optional surrounding spaces as a bigint. Other input returns null."""
    return regexp_extract(text, r"\A *([0-9]{1,18}) *\z", 1).try_cast("bigint")


def parse_grouped_int(text: Column | str) -> Column:
    """Parse an integer with thousands separators, such as ``1,250,000``. Invalid input returns null."""
    return parse_digits(replace(text, lit(",")))


def year_from_text(date: Column | str, pivot: int = 0) -> Column:
    """Extract the year from a month/day/year string, or return null if it cannot be parsed.

    Two-digit years below ``pivot`` map to the 2000s, and the rest to the 1900s.
    """
    year = parse_digits(substring_index(date, "/", -1))
    return year + when(year < pivot, 2000).when(year < 100, 1900).otherwise(0)


def qualified_label(name: Column | str, qualifier: Column | str) -> Column:
    """Format a label as ``name (qualifier)``, or return null if either input is null."""
    return concat(name, lit(" ("), qualifier, lit(")"))


def _format_fixed_point(value: Column, digits: int, suffix: str) -> Column:
    return concat(value.cast(f"decimal(38,{digits})").cast("string"), lit(suffix))


def compact_currency(amount: Column, symbol: str, million_digits: int) -> Column:
    """Format an amount as ``$1.25M``, ``$13K`` or ``$999`` depending on magnitude, rounding half away from zero."""
    exact = amount.cast("decimal(38,16)")
    formatted = (
        when(
            F.abs(exact) >= 1_000_000,
            _format_fixed_point(exact / 1_000_000, million_digits, "M"),
        )
        .when(F.abs(exact) >= 1_000, _format_fixed_point(exact / 1_000, 0, "K"))
        .otherwise(_format_fixed_point(exact, 0, ""))
    )
    return concat(lit(symbol), formatted)


def percent_label(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, such as ``70.6%``, rounding half away from zero."""
    return _format_fixed_point(F.round(fraction, 3) * 100, 1, "%")
