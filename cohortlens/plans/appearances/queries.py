"""Entry points for profiling and data quality checks on ``appearances``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.distribution import approx_quartiles
from cohortlens.operators.profiling import profile_columns, value_counts
from cohortlens.operators.rollup import approx_distinct_with_total
from cohortlens.plans.appearances import checks
from cohortlens.plans.appearances.columns import CATEGORICAL_COLUMNS
from cohortlens.sources.tables import Source, load_table, read_table


def appearance_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the table's shape, including each column's data type and count of null or NaN values."""
    return profile_columns(read_table(spark, source, "appearances"))


def appearance_numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric column."""
    return checks.numeric_summary(load_table(spark, source, "appearances"))


def approx_numeric_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each numeric column's quartiles with sketches. Use when high cardinality makes exact ones expensive."""
    appearances = load_table(spark, source, "appearances")
    return approx_quartiles(appearances, checks.measured_columns(appearances))


def appearance_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count value frequencies in the five categorical columns to help detect misspellings."""
    return value_counts(read_table(spark, source, "appearances"), CATEGORICAL_COLUMNS)


def market_value_constancy(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each player has a single market value."""
    return checks.check_market_value_constancy(
        checks.build_player_check_inputs(read_table(spark, source, "appearances"))
    )


def supplied_totals_check(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the supplier's totals for goals, assists and minutes against the match rows."""
    return checks.supplied_totals(
        checks.build_player_check_inputs(read_table(spark, source, "appearances"))
    )


def approx_team_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return row counts and approximate distinct player and match counts, per team and overall."""
    distinct_cols = {"players": "player_id", "matches": "match_id"}
    counts_df = approx_distinct_with_total(
        read_table(spark, source, "appearances"), "team", distinct_cols
    )
    return counts_df.withColumnRenamed("row_count", "match_rows")
