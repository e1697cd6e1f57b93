"""Data profiling and data quality checks for downstream assumptions. Failures are reported, never raised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cohortlens.execution import checkpoint
from cohortlens.functions.aggregates import to_micros, total
from cohortlens.functions.literals import quoted, text_literal
from cohortlens.functions.numeric import percent_of
from cohortlens.operators.entities import Rollup
from cohortlens.operators.ranking import number_rows
from cohortlens.operators.reshape import attach_totals, floating_columns
from cohortlens.operators.rollup import Measures, join_summary, summarise


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and missing (null or NaN) count, computed in one scan."""
    float_cols = floating_columns(df)

    def build_profile_sql(ordinal: int, name: str, data_type: str) -> str:
        value = f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
        return f"""named_struct('column_name', {text_literal(name)}, 'ordinal', {ordinal},
            'data_type', {text_literal(data_type)}, 'present_count', count({value}))"""

    profiles_sql = ", ".join(
        build_profile_sql(ordinal, *column)
        for ordinal, column in enumerate(df.dtypes, start=1)
    )
    return (
        summarise(
            df, [], {"row_count": "count(*)", "columns": f"array({profiles_sql})"}
        )
        .selectExpr(
            "inline(columns)",
            "row_count",
            "aggregate(columns, 0L, (missing, c) -> missing + row_count - c.present_count) AS total_missing",
        )
        .selectExpr(
            "column_name",
            "ordinal",
            "data_type",
            "row_count",
            "present_count",
            "row_count - present_count AS missing_count",
            "total_missing",
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values with ``row_count`` and rank (``place``), most frequent first."""
    values_df = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    counts_df = summarise(
        values_df, ["column_name", "value"], {"row_count": "count(*)"}
    )
    return number_rows(counts_df, [desc("row_count"), "value"], by=["column_name"])


def constancy_measure(rollup: Rollup, column: str) -> Measures:
    """Return the per-entity distinct count measure required by :func:`check_constant`."""
    return {"distinct_values": rollup.count_distinct(column)}


def check_constant(entities_df: DataFrame) -> DataFrame:
    """Count entities by their number of ``distinct_values``. The check passes if every entity has exactly one."""
    counts_df = checkpoint(
        summarise(entities_df, ["distinct_values"], {"entities": "count(*)"})
    )
    return attach_totals(
        counts_df, {"check_passed": expr("bool_and(distinct_values = 1)")}
    )


def agreement_measures(
    rollup: Rollup, pairs: Mapping[str, tuple[str, str]]
) -> Measures:
    """Build measures for :func:`reconcile_totals` that compare an entity's sum with its first reported total.

    ``pairs`` maps each measure to its value column and reported total column. A missing total counts as a mismatch.
    """
    return {
        f"{name}_agree": f"{total(value_col, rollup)} = {rollup.first(total_col)}"
        for name, (value_col, total_col) in pairs.items()
    }


def reconcile_totals(entities_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count the entities whose computed and reported totals match, for each ``measure``."""
    match_counts = {name: f"count_if({quoted(f'{name}_agree')})" for name in measures}
    return (
        summarise(entities_df, [], {"entities": "count(*)", **match_counts})
        .unpivot("entities", list(measures), "measure", "matching")
        .select(
            "measure",
            "entities",
            "matching",
            percent_of("matching", "entities").alias("match_pct"),
        )
    )


def reconcile_copies(
    copies_df: DataFrame,
    copy_rows_df: DataFrame,
    master_df: DataFrame,
    copy_key: str,
    join_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compare each copy's rows with the master rows that share its ``join_key``, as multisets.

    ``copies_df`` maps each ``copy_key`` to its ``join_key``, and ``copy_rows_df`` contains both. Comparison is
    null-safe, and doubles are compared to six decimal places. Only the intersection is joined and the differences
    are derived from row counts, which avoids duplicating the master rows for every copy.
    """
    float_cols = floating_columns(master_df)
    fields = (
        f"{to_micros(name) if name in float_cols else quoted(name)} AS {quoted(name)}"
        for name in columns
    )
    content = expr(f"struct({', '.join(fields)})")

    copy_content_df = copy_rows_df.withColumn("content", content)
    copy_counts_df = summarise(
        copy_content_df, [copy_key, join_key, "content"], {"n": "count(*)"}
    )
    master_counts_df = summarise(
        master_df.withColumn("content", content),
        [join_key, "content"],
        {"master_n": "count(*)"},
    )
    overlap_df = summarise(
        join_summary(copy_counts_df, master_counts_df, [join_key, "content"], "left"),
        [copy_key],
        {"copy_rows": "sum(n)", "shared": "sum(least(n, coalesce(master_n, 0)))"},
    )
    return (
        join_summary(
            copies_df,
            summarise(master_df, [join_key], {"master_rows": "count(*)"}),
            [join_key],
            "left",
        )
        .join(overlap_df, copy_key, "left")
        .fillna(0, ["copy_rows", "master_rows", "shared"])
        .selectExpr(
            copy_key,
            join_key,
            "copy_rows",
            "master_rows",
            "copy_rows - shared AS only_in_copy",
            "master_rows - shared AS only_in_master",
            "copy_rows = shared AND master_rows = shared AS same_data",
        )
    )
