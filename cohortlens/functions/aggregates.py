"""SQL aggregate expressions over a named column, for use with :func:`cohortlens.operators.rollup.summarise`.

Floating-point sums depend on summation order, which is nondeterministic on a cluster. This can break ties between
equal players and make a constant metric appear to vary. The ``stable_`` aggregates therefore sum integer micros
(millionths), split into high and low parts that stay exact for over ten billion rows per key. The residual beyond
six decimal places is summed separately. Values too large to represent in micros go entirely into the residual.
"""

from __future__ import annotations

from cohortlens.functions.literals import quoted

_MAX_EXACT_MICROS_VALUE = 2**53 // 10**6
_LOW_PART = 2**20


class Aggregates:
    """The sum and count primitives behind this module's totals and means. Each takes a row-level SQL expression.

    This implementation aggregates rows directly. Subclasses can use partial aggregates that are merged later.
    """

    def sum(self, expr: str) -> str:
        return f"sum({expr})"

    def count(self, expr: str) -> str:
        return f"count({expr})"

    def mean(self, expr: str) -> str:
        """Return the mean of the non-null values as a double, or null if there are none."""
        return f"try_divide({self.sum(f'double({expr})')}, {self.count(expr)})"


ROWS = Aggregates()


def first_non_null(column: str, order_by: str) -> str:
    """Return the first non-null value, ordered by ``order_by``."""
    return f"min_by({quoted(column)}, IF({quoted(column)} IS NULL, NULL, {quoted(order_by)}))"


def first_by(column: str, major_key: str, minor_key: str) -> str:
    """Return the first value ordered by two integer SQL expressions. ``major_key`` must fit in 18 digits.

    The keys are packed into one decimal. Unlike a struct, it has a fixed-size aggregation buffer, avoiding a sort.
    """
    return f"min_by({quoted(column)}, cast({major_key} AS decimal(18, 0)) * {2**64}BD + {minor_key})"


def total(column: str, over: Aggregates = ROWS) -> str:
    """Return the sum of the non-null values, or 0 if there are none."""
    return f"coalesce({over.sum(quoted(column))}, 0)"


def to_micros(column: str) -> str:
    """Convert each value to micros (millionths), rounded to the nearest integer."""
    return f"rint({quoted(column)} * 1e6)"


def _stable_sums(column: str, over: Aggregates) -> tuple[str, str]:
    """Return the sum of a column's integer micros and the sum of its residuals."""
    micros = f"IF(abs({quoted(column)}) < {_MAX_EXACT_MICROS_VALUE}D, {to_micros(column)}, 0D)"
    high = f"rint({micros} * {1 / _LOW_PART}D) * {_LOW_PART}D"
    return f"({over.sum(high)} + {over.sum(f'{micros} - {high}')})", over.sum(
        f"{quoted(column)} - {micros} / 1e6"
    )


def stable_total(column: str, over: Aggregates = ROWS) -> str:
    """Sum doubles like :func:`total`, independently of row order for values with up to six decimal places."""
    micros, residual = _stable_sums(column, over)
    return f"coalesce({micros} / 1e6 + {residual}, 0)"


def stable_mean(column: str, over: Aggregates = ROWS) -> str:
    """Average doubles so that mathematically equal means are identical for values with up to six decimal places."""
    (micros, residual), count = _stable_sums(column, over), over.count(quoted(column))
    return f"try_divide({micros}, {count}) / 1e6 + try_divide({residual}, {count})"


def quantile_sketch(column: str, size: int) -> str:
    """Build a mergeable KLL sketch (Karnin, Lang and Liberty, 2016) that retains about ``3 * size`` values."""
    return f"kll_sketch_agg_double(double({quoted(column)}), {size})"


def rounded_mean(column: str, digits: int, decimals: int = 0, unit: int = 1) -> str:
    """Return the mean divided by ``unit``, rounded half to even to ``digits`` places.

    Values are averaged as decimals with scale ``decimals`` so that rounding ties are detected exactly.
    Only values that overflow the decimal type are summed as doubles.
    """
    name = quoted(column)
    decimal_value = f"try_cast({name} AS decimal({min(18 + decimals, 28)}, {decimals}))"
    exact_term = (
        f"try_divide(coalesce(sum({decimal_value}), 0), count({name}) * {unit})"
    )
    overflow_term = f"avg(nvl2({decimal_value}, 0D, {name})) / {unit}"
    return f"""IF(
        {overflow_term} = 0, double(bround({exact_term}, {digits})), bround({overflow_term} + {exact_term}, {digits}))"""
