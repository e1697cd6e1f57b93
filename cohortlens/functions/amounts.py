"""Exact decimal sums of JSON numbers, with a floating-point fallback on overflow.

An amount is a struct of ``exact`` (decimal), ``rough`` (double approximation) and ``size`` (sum of absolute values).
The decimal holds twenty integer digits. Larger sums fall back to the double.
"""

from __future__ import annotations

_MAX_EXACT_MAGNITUDE = 9.9e19


def of(number: str) -> str:
    """Build an amount struct from a variant column containing a number or null."""
    approx = f"try_cast({number} AS double)"
    return f"struct(try_cast({number} AS decimal(38,18)) AS exact, {approx} AS rough, abs({approx}) AS size)"


def total(amount: str, where: str = "true") -> str:
    """Sum the amounts in rows matching ``where``, returning a zero amount if there are none."""
    fields = ("exact", "rough", "size")
    sums = (
        f"coalesce(try_sum(IF({where}, {amount}.{field}, NULL)), 0) AS {field}"
        for field in fields
    )
    return f"struct({', '.join(sums)})"


def is_exact(amount: str) -> str:
    """Check that no term or partial sum could have overflowed the decimal."""
    return f"{amount}.size < {_MAX_EXACT_MAGNITUDE}"


def value(amount: str) -> str:
    """Convert the amount to a double."""
    return f"IF({is_exact(amount)}, double({amount}.exact), {amount}.rough)"


def mean(amount: str, count: str) -> str:
    """Return the amount divided by ``count`` as a double, or 0 if the count is 0."""
    exact, approx = (
        f"try_divide({amount}.{field}, {count})" for field in ("exact", "rough")
    )
    return f"coalesce(IF({is_exact(amount)}, double({exact}), {approx}), 0)"
