"""DuckDB reference queries for the ``appearances`` profiles and data quality checks."""

from cohortlens.plans.appearances.columns import CATEGORICAL_COLUMNS, SUPPLIED_TOTALS
from cohortlens.plans.sql_parts import get_column_types, numeric_summary

_PRESENT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{dtype}' AS data_type, count(*) AS row_count,
        count({name}) {f"FILTER (NOT isnan({name}))" if dtype == "double" else ""} AS present_count FROM appearances"""
    for ordinal, (name, dtype) in enumerate(
        get_column_types("appearances").items(), start=1
    )
)

APPEARANCE_COLUMN_PROFILE = f"""
SELECT *, row_count - present_count AS missing_count, sum(row_count - present_count) OVER ()::BIGINT AS total_missing
FROM ({_PRESENT_COUNTS})
"""

APPEARANCE_NUMERIC_SUMMARY = numeric_summary("appearances")

APPEARANCE_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, {name}) AS place
    FROM appearances WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in CATEGORICAL_COLUMNS
)

MARKET_VALUE_CONSTANCY = """
SELECT distinct_values, count(*) AS players, bool_and(distinct_values = 1) OVER () AS check_passed
FROM (
    SELECT count(DISTINCT market_value_eur) AS distinct_values
    FROM appearances WHERE player_id IS NOT NULL GROUP BY player_id
)
GROUP BY distinct_values
"""

SUPPLIED_TOTALS_CHECK = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count(*) AS players, count(*) FILTER (agrees) AS matching_players,
        100 * count(*) FILTER (agrees) / nullif(count(*), 0) AS match_pct
    FROM (
        SELECT coalesce(sum({per_match_col}), 0) = arg_min({total_col}, row_id) AS agrees
        FROM appearances WHERE player_id IS NOT NULL GROUP BY player_id
    )"""
    for measure, (per_match_col, total_col) in SUPPLIED_TOTALS.items()
)
