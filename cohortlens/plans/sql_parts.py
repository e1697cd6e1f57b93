"""DuckDB SQL fragments shared by the ``sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence

from cohortlens.sources.schemas import SCHEMAS

JSON_OBJECT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"

_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_NUMERIC_TYPES = f"{_INTEGER_TYPES}, 'DOUBLE'"


def get_column_types(table: str) -> dict[str, str]:
    """Return the Spark type of each column in the table's schema."""
    return {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}


def nullify_non_finite(table: str) -> str:
    """Build a subquery over ``table`` that replaces NaN and infinite values with null."""
    double_columns = [
        name for name, dtype in get_column_types(table).items() if dtype == "double"
    ]
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def unpivot(measures: Sequence[str], name_column: str, value_column: str) -> str:
    """Build the name and value select expressions that unpivot each row into one row per measure."""
    return f"unnest({list(measures)}) AS {name_column}, unnest([{', '.join(measures)}]::DOUBLE[]) AS {value_column}"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers with exact half-to-even rounding. The denominator must be positive."""
    dividend = f"abs(({numerator})::HUGEINT)"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    should_round_up = (
        f"2 * ({dividend} % {divisor}) + {dividend} // {divisor} % 2 > {divisor}"
    )
    return f"(sign({numerator}) * ({dividend} // {divisor} + ({should_round_up})::INT))"


def pearson(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation over rows where both values are non-null.

    The result is null if either column is constant within floating-point tolerance.
    """
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    non_constant_checks = (
        f"max({column}) {non_null_filter} - min({column}) {non_null_filter} > 1e-13 * max(abs({column})) {non_null_filter}"
        for column in (x, y)
    )
    return f"CASE WHEN {' AND '.join(non_constant_checks)} THEN corr({x}, {y}) END"


def correlation_matrix(
    source_query: str, key_column: str, measures: Sequence[str], count_alias: str
) -> str:
    """Build a query for the pairwise non-null row count and correlation of every ordered pair of ``measures``."""
    return f"""
    WITH long AS MATERIALIZED (
        SELECT {key_column} AS id, {unpivot(measures, "measure", "v")} FROM ({source_query})
        UNION ALL SELECT NULL, unnest({list(measures)}), NULL
    )
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.v + b.v) AS {count_alias},
        {pearson("a.v", "b.v")} AS correlation
    FROM long a JOIN long b ON a.id IS NOT DISTINCT FROM b.id GROUP BY a.measure, b.measure
    """


def numeric_summary(table: str) -> str:
    """Build a query for the count, mean, stddev, min, max and quartiles of each numeric column except ``row_id``."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
            min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
            quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM {table}) WHERE isfinite(v)"""
        for name, dtype in get_column_types(table).items()
        if dtype in ("int", "bigint", "double") and name != "row_id"
    )


def typed(node: str, path: str, sql_type: str, kinds: str | None = None) -> str:
    """Build SQL casting the value at ``path`` to ``sql_type``; null if missing or its JSON type is not in ``kinds``."""
    kinds = kinds or {
        "VARCHAR": f"'VARCHAR', {_NUMERIC_TYPES}",
        "INT": _INTEGER_TYPES,
        "BIGINT": _INTEGER_TYPES,
    }.get(sql_type, _NUMERIC_TYPES)
    return f"CASE WHEN json_type({node}, '{path}') IN ({kinds}) THEN try_cast({node} ->> '{path}' AS {sql_type}) END"


def json_array_elements(node: str, path: str) -> str:
    """Build SQL that extracts the elements of the JSON array at ``path``, or an empty list if it is not an array."""
    return f"CASE WHEN json_type({node}, '{path}') = 'ARRAY' THEN json_extract({node}, '{path}[*]') ELSE [] END"
