"""Squad-level aggregates and comparisons for the team dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from cohortlens.functions.aggregates import stable_mean, total
from cohortlens.operators.ranking import number_rows, top_k
from cohortlens.operators.rollup import entity_rollup
from cohortlens.operators.scoring import (
    compare_to_average,
    minmax_scale,
    with_average_row,
)

SQUAD_MEASURES = {
    "squad_size": "count(*)",
    "avg_age": "avg(age)",
    "total_market_value_eur": total("market_value_eur"),
    "avg_market_value_eur": "avg(market_value_eur)",
    "total_goals": total("goals"),
    "total_assists": total("assists"),
    "avg_pass_accuracy": stable_mean("pass_accuracy"),
    "avg_distance_km": stable_mean("distance_covered_km"),
    "avg_stamina_score": stable_mean("stamina_score"),
    "avg_player_rating": stable_mean("player_rating"),
    "total_yellow_cards": total("yellow_cards"),
    "total_red_cards": total("red_cards"),
    "total_cards": f"{total('yellow_cards')} + {total('red_cards')}",
    "total_player_of_match": total("player_of_match_awards"),
}

# Measures used to compare squads.
COMPARISON_MEASURES = (
    "total_market_value_eur",
    "total_goals",
    "avg_pass_accuracy",
    "avg_player_rating",
    "avg_distance_km",
)
COMPARISON_COLUMNS = ("team", "squad_size", "avg_age", *COMPARISON_MEASURES)
RADAR_TEAMS = 5
AVERAGE_LABEL = "Tournament Average"


def _market_value_order() -> list[Column | str]:
    return [desc("total_market_value_eur"), "team"]


def aggregate_squads(players: DataFrame) -> DataFrame:
    """Aggregate players to one row per team. Averages weight each player equally, regardless of playing time."""
    return entity_rollup(players, "team", SQUAD_MEASURES)


def rank_by_value(squads: DataFrame) -> DataFrame:
    """Add ``value_place``, each squad's rank by descending total market value."""
    return number_rows(squads, _market_value_order(), name="value_place").select(
        "team", "value_place", *SQUAD_MEASURES
    )


def compute_radar_scores(squads: DataFrame, limit: int = RADAR_TEAMS) -> DataFrame:
    """Return the comparison measures of the most valuable squads, min-max scaled to 0-100 across all teams."""
    top_squads = top_k(squads, _market_value_order(), limit, "value_place")
    scaled = minmax_scale(
        top_squads, squads, ["team", "value_place"], COMPARISON_MEASURES
    )
    return scaled.select("team", "metric", "value_place", "raw_value", "scaled_value")


def with_tournament_average(squads: DataFrame) -> DataFrame:
    """Append a tournament average row with the unweighted mean of each squad measure."""
    return with_average_row(
        squads,
        "team",
        AVERAGE_LABEL,
        [name for name in squads.columns if name in SQUAD_MEASURES],
    )


def against_average(squads: DataFrame) -> DataFrame:
    """Return each comparison measure, raw and as a percentage of the average, for every squad and the average row."""
    return compare_to_average(
        with_tournament_average(squads), COMPARISON_MEASURES
    ).select(
        "team",
        "is_average",
        "metric",
        "raw_value",
        "average_value",
        "pct_of_average",
        "squad_size",
        "avg_age",
    )


def compare_head_to_head(
    squads: DataFrame, team: str | None = None, rival: str | None = None
) -> DataFrame:
    """Compare ``team`` (default: first alphabetically) with ``rival`` (default: tournament average) per measure."""
    comparison = against_average(squads)
    selected_team = squads.agg(F.min("team")).scalar() if team is None else lit(team)
    is_team = ~col("is_average")
    team_col = col("team")
    team_metrics = comparison.filter(is_team & (team_col == selected_team)).select(
        "metric", "team", "raw_value", "pct_of_average"
    )
    rival_metrics = comparison.filter(
        ~is_team if rival is None else is_team & (team_col == rival)
    ).selectExpr(
        "metric",
        "team AS rival",
        "raw_value AS rival_value",
        "pct_of_average AS rival_pct_of_average",
    )
    return team_metrics.join(rival_metrics, "metric")
