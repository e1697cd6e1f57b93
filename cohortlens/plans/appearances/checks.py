"""Profiling and data quality checks for the ``appearances`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.operators.distribution import describe
from cohortlens.operators.entities import Rollup
from cohortlens.operators.profiling import (
    agreement_measures,
    check_constant,
    constancy_measure,
    reconcile_totals,
)
from cohortlens.operators.reshape import numeric_columns
from cohortlens.operators.rollup import Measures
from cohortlens.plans.appearances.columns import SUPPLIED_TOTALS

# The column expected to be constant per player, and the output columns of :func:`player_checks`.
CONSTANT_COLUMN = "market_value_eur"
CHECK_COLUMNS = (
    "distinct_values",
    *(f"{measure}_agree" for measure in SUPPLIED_TOTALS),
)


def measured_columns(appearances: DataFrame) -> list[str]:
    """Return all numeric column names except ``row_id``."""
    return [name for name in numeric_columns(appearances) if name != "row_id"]


def numeric_summary(appearances: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measured column."""
    return describe(appearances, measured_columns(appearances))


def player_checks(players: Rollup) -> Measures:
    """Return per-player measures for the two checks below. Jobs can add these to an existing player rollup."""
    return {
        **constancy_measure(players, CONSTANT_COLUMN),
        **agreement_measures(players, SUPPLIED_TOTALS),
    }


def build_player_check_inputs(appearances: DataFrame) -> DataFrame:
    """Build a standalone player rollup with only the measures needed by the two checks below."""
    players = Rollup(appearances, "player_id", "row_id", [CONSTANT_COLUMN])
    return players.table(player_checks(players))


def check_market_value_constancy(players: DataFrame) -> DataFrame:
    """Count players by number of distinct market values. The rollups assume the first value is correct."""
    return check_constant(players).withColumnRenamed("entities", "players")


def supplied_totals(players: DataFrame) -> DataFrame:
    """Report how often the supplier's tournament totals reconcile with the sums of each player's match rows."""
    reconciliation_df = reconcile_totals(players, list(SUPPLIED_TOTALS))
    return reconciliation_df.withColumnsRenamed(
        {"entities": "players", "matching": "matching_players"}
    )
