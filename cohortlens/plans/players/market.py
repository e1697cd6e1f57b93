"""Market value distribution and correlations with player metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from cohortlens.functions.literals import from_records
from cohortlens.functions.numeric import log_amount
from cohortlens.operators.correlation import (
    correlation_matrix,
    compute_target_correlations,
)
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import entity_rollup, firsts
from cohortlens.plans.appearances.columns import POSITIONS

# Measured or provider-supplied metrics only. Scores derived from them would be redundant.
VALUE_METRICS = (
    "goals_p90",
    "assists_p90",
    "xg_p90",
    "xa_p90",
    "shots_p90",
    "shots_on_target_p90",
    "key_passes_p90",
    "successful_dribbles_p90",
    "pass_accuracy",
    "tackles_p90",
    "interceptions_p90",
    "clearances_p90",
    "blocks_p90",
    "recoveries_p90",
    "distance_covered_km",
    "stamina_score",
    "age",
    "matches_played",
    "minutes_played",
    "player_rating",
    "performance_score",
    "creativity_score",
    "consistency_score",
    "clutch_performance_score",
)

ALL_POSITIONS_LABEL = "all"


def market_values(appearances: DataFrame) -> DataFrame:
    """Return each player's first non-null market value on two scales, ``raw`` and ``log``."""
    players = entity_rollup(
        appearances, "player_id", firsts(["market_value_eur"], "row_id")
    )
    value = col("market_value_eur")
    return players.select(value.alias("raw"), log_amount(value).alias("log"))


def value_correlations(players: DataFrame) -> DataFrame:
    """Rank metrics by correlation with log market value, across all players and within each position.

    The per-position results show whether a metric is just a proxy for a higher-valued position.
    """
    cohorts = array(
        lit(ALL_POSITIONS_LABEL),
        when(col("position").isin(*POSITIONS), col("position")),
    )
    cohort_players = players.select(
        *VALUE_METRICS,
        log_amount(col("market_value_eur")).alias("log_value"),
        explode(cohorts).alias("cohort"),
    ).filter("cohort IS NOT NULL")
    # Add a placeholder row with null metrics per cohort so that empty cohorts still appear in the report.
    placeholders = from_records(
        players.sparkSession,
        [[name] for name in (ALL_POSITIONS_LABEL, *POSITIONS)],
        "cohort string",
    )
    correlations = compute_target_correlations(
        union_all([cohort_players, placeholders]),
        VALUE_METRICS,
        "log_value",
        ["cohort"],
    )
    return correlations.withColumnsRenamed({"feature": "metric", "n": "players"})


def rating_agreement(scored: DataFrame) -> DataFrame:
    """Correlate the value score and the provider's two overall ratings, neither of which is an input to the score."""
    matrix = correlation_matrix(
        scored, ["value_score", "player_rating", "performance_score"]
    )
    return matrix.withColumnRenamed("n", "players")
