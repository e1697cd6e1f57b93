"""Feature selection for team market value models: confounding, target correlation and collinearity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.literals import from_records
from cohortlens.operators.correlation import (
    compute_pair_statistics,
    redundant_pairs,
    compute_target_correlations,
)
from cohortlens.operators.regression import compute_moments
from cohortlens.operators.rollup import entity_rollup, means, summarise, totals
from cohortlens.plans.appearances.columns import MATCH_COUNTS
from cohortlens.plans.teams.profile import RATE_MEASURES, TEAM_MEASURES

TARGET = "market_value_eur"
NUM_CANDIDATE_FEATURES = 13
REDUNDANCY_THRESHOLD = 0.85
MAX_VIF = 10


def team_means(appearances: DataFrame) -> DataFrame:
    """Compute the per-appearance mean of each feature and of market value, grouped by team."""
    measures = (
        means(appearances, MATCH_COUNTS)
        | means(appearances, RATE_MEASURES, "avg_")
        | means(appearances, [TARGET])
    )
    return entity_rollup(appearances, "team", measures)


def exposure_confound(appearances: DataFrame) -> DataFrame:
    """Correlate the total and per-appearance mean of each match count with team minutes played.

    Totals mostly reflect playing time, which is why the models use means.
    """
    teams = entity_rollup(
        appearances,
        "team",
        {
            **totals(appearances, ["minutes_played"]),
            **totals(appearances, MATCH_COUNTS, "sum_"),
            **means(appearances, MATCH_COUNTS, "avg_"),
        },
    )
    pairs = [
        ("minutes_played", f"{prefix}_{name}")
        for prefix in ("sum", "avg")
        for name in MATCH_COUNTS
    ]
    correlations = compute_pair_statistics(teams, pairs).selectExpr(
        "left(y_name, 3) AS form", "substring(y_name, 5) AS measure", "n", "correlation"
    )
    return summarise(
        correlations,
        ["measure"],
        {
            "teams": "max(n)",
            "sum_correlation": "max(correlation) FILTER (WHERE form = 'sum')",
            "mean_correlation": "max(correlation) FILTER (WHERE form = 'avg')",
        },
    )


def rank_features(teams: DataFrame) -> DataFrame:
    """Rank team features by absolute correlation with market value."""
    return compute_target_correlations(teams, TEAM_MEASURES, TARGET).withColumnRenamed(
        "n", "teams"
    )


def leading_features(
    teams: DataFrame, limit: int = NUM_CANDIDATE_FEATURES
) -> list[str]:
    """Return the names of the top ``limit`` features in rank order."""
    return [row.feature for row in rank_features(teams).orderBy("place").take(limit)]


def find_redundant_features(
    teams: DataFrame, ranked_features: Sequence[str]
) -> DataFrame:
    """Find highly correlated feature pairs, in which the lower-ranked feature is redundant."""
    return redundant_pairs(teams, ranked_features, REDUNDANCY_THRESHOLD)


def build_vif_report(teams: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF), using only teams with no missing features."""
    moments = compute_moments(teams, features)
    rows = [
        (name, moments.rows, vif)
        for name, vif in moments.inflation_factors(features).items()
    ]
    report = from_records(
        teams.sparkSession, rows, "feature string, teams bigint, vif double"
    )
    return report.selectExpr("*", f"vif > {MAX_VIF} AS concerning")


def build_vif_elimination_report(
    teams: DataFrame, ranked_features: Sequence[str]
) -> DataFrame:
    """Repeatedly drop the highest-VIF feature until none exceeds ``MAX_VIF``, and report each elimination round."""
    elimination_results = compute_moments(teams, ranked_features).eliminate_collinear(
        ranked_features, MAX_VIF
    )
    rows = [
        (name, rank, *elimination_results[name])
        for rank, name in enumerate(ranked_features, start=1)
    ]
    schema = "feature string, screening_place int, dropped_in_round int, vif double"
    return from_records(teams.sparkSession, rows, schema)
