"""Column arithmetic. Division by zero always returns null, never an error or infinity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, log1p, rint, try_divide, when

from cohortlens.functions.literals import quoted


class Band(NamedTuple):
    """The factor for values below ``limit``, or up to and including it when ``inclusive``."""

    limit: float
    factor: float
    inclusive: bool = False


def scale_round(value: Column | str, unit: int, digits: int) -> Column:
    """Scale ``value`` to ``unit``, such as millions, and round half to even.

    Dividing only once before rounding keeps rounding ties exact for integer inputs.
    """
    return rint(try_divide(value, lit(unit / 10**digits))) / 10**digits


def ratio(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """Return the quotient, rounded half to even."""
    return rint(try_divide(numerator, denominator) * 10**digits) / 10**digits


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return try_divide(part, total) * 100


def variance_pct(variance: Column, budget: Column) -> Column:
    """Return a monetary variance as an exact ``decimal(6,2)`` percentage of budget, or null on overflow."""
    # A dividend with scale 6 gives the quotient enough precision to avoid double rounding.
    fraction = try_divide(variance.cast("decimal(21,6)"), budget)
    return (F.round(fraction, 4) * 100).try_cast("decimal(6,2)")


def log_amount(amount: Column) -> Column:
    """Return ln(1 + amount), or null for a negative amount. The inverse is ``expm1``."""
    return when(amount >= 0, log1p(amount))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values in ``columns``, or null if all are null."""
    sum_expr = " + ".join(f"coalesce({quoted(name)}, 0)" for name in columns)
    count_expr = " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns)
    return expr(f"try_divide({sum_expr}, {count_expr})")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum the weighted columns as doubles in the given order. The result is null if any term is null."""
    return expr(
        " + ".join(
            f"{float(weight)!r}D * {quoted(name)}" for name, weight in weights.items()
        )
    )


def band_factor(value: Column, bands: Sequence[Band], default: float) -> Column:
    """Return the factor of the first band containing ``value``, or ``default`` if it is null or above all bands."""
    matches = [
        when(value <= band.limit if band.inclusive else value < band.limit, band.factor)
        for band in bands
    ]
    return coalesce(*matches, lit(default))


def by_magnitude(value: Column | str) -> Column:
    """Order by descending absolute value with nulls last, rounding so that floating-point noise counts as a tie."""
    return F.round(F.abs(value), 9).desc_nulls_last()
