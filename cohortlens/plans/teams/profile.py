"""Team totals aggregated from appearances, with their correlations, trends and distributions."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame

from cohortlens.functions.aggregates import total
from cohortlens.operators.bootstrap import compute_trend_bands
from cohortlens.operators.correlation import correlation_matrix, compute_pair_statistics
from cohortlens.operators.distribution import density, histogram
from cohortlens.operators.rollup import entity_rollup, firsts, means, summarise, totals
from cohortlens.plans.appearances.columns import MATCH_COUNTS

# Rates are averaged; all other measures are summed.
RATE_MEASURES = ("pass_accuracy", "save_percentage")
TEAM_MEASURES = (*MATCH_COUNTS, *(f"avg_{name}" for name in RATE_MEASURES))

# Measures selected for detailed analysis, and the (x, y) pairs that get a bootstrap confidence band.
SELECTED_MEASURES = (
    "goals",
    "dribbles_attempted",
    "shots",
    "key_passes",
    "successful_passes",
    "recoveries",
    "clearances",
    "aerial_duels_won",
    "red_cards",
    "clean_sheet",
    "avg_save_percentage",
)
BOOTSTRAP_TREND_PAIRS = (
    ("dribbles_attempted", "goals"),
    ("key_passes", "shots"),
    ("recoveries", "successful_passes"),
    ("clearances", "aerial_duels_won"),
    ("avg_save_percentage", "red_cards"),
    ("avg_save_percentage", "clean_sheet"),
)
DENSITY_POINTS = 200
HISTOGRAM_BINS = 10


def team_totals(appearances: DataFrame) -> DataFrame:
    """Aggregate appearances by team, summing match counts and averaging rates."""
    return entity_rollup(
        appearances,
        "team",
        totals(appearances, MATCH_COUNTS) | means(appearances, RATE_MEASURES, "avg_"),
    )


def team_profiles(appearances: DataFrame) -> DataFrame:
    """Return team totals with squad size, squad value and goals per shot. A player's value counts once per team."""
    valid_appearances = appearances.dropna(subset=["team", "player_id"])
    player_values = summarise(
        valid_appearances, ["team", "player_id"], firsts(["market_value_eur"], "row_id")
    )
    squads = summarise(
        player_values,
        ["team"],
        {"team_size": "count(*)", "team_value": total("market_value_eur")},
    )
    return (
        team_totals(appearances)
        .join(squads, "team", "left")
        .fillna(0, ["team_size", "team_value"])
        .selectExpr("*", "try_divide(goals, shots) AS goal_chance")
    )


def compute_correlations(teams: DataFrame) -> DataFrame:
    """Compute the correlation matrix of all team measures."""
    return correlation_matrix(teams, TEAM_MEASURES).withColumnRenamed("n", "teams")


def pairwise_trends(teams: DataFrame) -> DataFrame:
    """Fit a least-squares line for each ordered pair of selected measures."""
    return compute_pair_statistics(
        teams, list(permutations(SELECTED_MEASURES, 2))
    ).selectExpr(
        "x_name AS x_measure",
        "y_name AS y_measure",
        "n AS teams",
        "slope",
        "intercept",
        "r2",
    )


def compute_histograms(teams: DataFrame) -> DataFrame:
    """Count teams per histogram bin for each selected measure."""
    bins = histogram(teams, SELECTED_MEASURES, HISTOGRAM_BINS)
    return bins.withColumnsRenamed({"column_name": "measure", "value_count": "teams"})


def estimate_densities(teams: DataFrame) -> DataFrame:
    """Compute a kernel density estimate for each selected measure."""
    return density(teams, SELECTED_MEASURES, DENSITY_POINTS).withColumnRenamed(
        "column_name", "measure"
    )


def compute_confidence_bands(teams: DataFrame) -> DataFrame:
    """Compute trend lines with 95% bootstrap confidence bands for ``BOOTSTRAP_TREND_PAIRS``."""
    return compute_trend_bands(teams, "team", BOOTSTRAP_TREND_PAIRS)
