"""Per-player summary and the transfer reports derived from it.

Market values are in millions, rounded to one decimal place. The reports rank, filter and average the rounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from cohortlens.functions.aggregates import to_micros, stable_mean, total
from cohortlens.functions.numeric import scale_round
from cohortlens.operators.entities import Rollup
from cohortlens.operators.ranking import number_rows, top_k
from cohortlens.operators.rollup import entity_rollup

TOP_PLAYERS = 100
ELITE_GOALS = 10
ELITE_VALUE_M = 50


def _market_value_order() -> list[Column | str]:
    return [desc("market_value_m"), "player_id"]


def summarise_players(appearances: DataFrame) -> DataFrame:
    """Return rounded market value, totals and mean rating per ``player_id``, keeping same-name players separate."""
    rollup = Rollup(
        appearances,
        "player_id",
        "row_id",
        ["player_name", "nationality", "position", "club_name"],
    )
    rating_sum = rollup.sum(to_micros("player_rating"))
    rating_count = rollup.count("player_rating")
    measures = {
        **rollup.firsts(["player_name", "nationality", "position"]),
        "club": rollup.first("club_name"),
        **rollup.firsts(["age", "market_value_eur"]),
        "total_goals": total("goals", rollup),
        "total_assists": total("assists", rollup),
        # Divide integer values once before rounding so that floating-point error cannot shift an exact .5 tie.
        "avg_rating": f"rint(try_divide({rating_sum}, {rating_count} * 1e5)) / 10",
        "total_minutes": total("minutes_played", rollup),
    }
    return (
        rollup.table(measures)
        .withColumn(
            "market_value_eur", scale_round("market_value_eur", 1_000_000, digits=1)
        )
        .withColumnRenamed("market_value_eur", "market_value_m")
    )


def get_most_valuable_players(
    summary: DataFrame, limit: int = TOP_PLAYERS
) -> DataFrame:
    """Return the top ``limit`` players by market value, with their performance statistics."""
    output_columns = summary.drop("age", "market_value_m", "total_minutes").columns
    return top_k(summary, _market_value_order(), limit).select(
        "place", *output_columns, "market_value_m"
    )


def position_means(summary: DataFrame) -> DataFrame:
    """Compute the player count and mean market value per position."""
    measures = {
        "players": "count(*)",
        "avg_market_value_m": stable_mean("market_value_m"),
    }
    return entity_rollup(summary, "position", measures)


def filter_elite_players(
    summary: DataFrame, min_goals: int = ELITE_GOALS, min_value_m: float = ELITE_VALUE_M
) -> DataFrame:
    """Return all players who meet both thresholds, ranked by descending market value."""
    output_columns = [
        "player_name",
        "nationality",
        "position",
        "total_goals",
        "total_assists",
        "market_value_m",
    ]
    elite_players = summary.filter(
        (col("total_goals") >= min_goals) & (col("market_value_m") >= min_value_m)
    )
    return number_rows(
        elite_players.select("player_id", *output_columns), _market_value_order()
    ).select("player_id", "place", *output_columns)
