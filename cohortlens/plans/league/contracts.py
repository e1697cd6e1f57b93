"""Contract reports comparing player salaries with performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cohortlens.execution import broadcast_if_small, checkpoint
from cohortlens.functions.aggregates import total
from cohortlens.functions.numeric import ratio, weighted_sum
from cohortlens.operators.correlation import with_trend
from cohortlens.operators.ranking import first_per_group
from cohortlens.operators.reshape import filter_latest_period, union_all
from cohortlens.operators.rollup import group_with_total, summarise

# Performance score weights for points, rebounds and assists per game, and the player efficiency rating.
PERFORMANCE_WEIGHTS = {"ppg": 1.0, "rpg": 0.7, "apg": 0.9, "per": 0.5}
VETERAN_AGE = 30


def overview(contracts: DataFrame) -> DataFrame:
    """Summarise counts, scoring and the highest-paid player, by position and overall.

    Numeric columns are hash-aggregated by position and team. Player names are aggregated only for rows whose salary
    matches the maximum of any position.
    """
    partial_aggs = {
        "contracts": "count(*)",
        "veterans": f"count_if(age > {VETERAN_AGE})",
        "points": "sum(ppg)",
        "scorers": "count(ppg)",
        "top_salary_m": "max(salary_m)",
    }
    team_stats = checkpoint(
        summarise(contracts, ["position", "team_name"], partial_aggs)
    )
    top_salaries = summarise(
        team_stats, ["position"], {"salary_m": "max(top_salary_m)"}
    ).select("salary_m")
    top_paid = contracts.join(broadcast_if_small(top_salaries), "salary_m", "left_semi")
    return group_with_total(
        union_all(
            [
                team_stats,
                checkpoint(
                    top_paid.select("position", "salary_m", "row_id", "player_name")
                ),
            ]
        ),
        "position",
        {
            "contracts": total("contracts"),
            "teams": "count(DISTINCT team_name)",
            "veterans": total("veterans"),
            "avg_ppg": "try_divide(sum(points), sum(scorers))",
            "top_salary_m": "max(top_salary_m)",
            "top_paid_player": "min_by(player_name, nvl2(salary_m, struct(-salary_m, row_id), NULL))",
        },
    )


def search(
    contracts: DataFrame, name_fragment: str, positions: Sequence[str]
) -> DataFrame:
    """Filter contracts by ``positions`` and a literal, case-sensitive substring of the player's name."""
    predicate = col("player_name").contains(name_fragment) & col("position").isin(
        *positions
    )
    output_columns = [
        "row_id",
        "league",
        "player_name",
        "team_name",
        "position",
        "season",
        "salary_m",
    ]
    return contracts.filter(predicate).select(*output_columns)


def score_current_contracts(contracts: DataFrame) -> DataFrame:
    """Return the latest season's contracts with their ``performance_score``."""
    return filter_latest_period(contracts, "season").withColumn(
        "performance_score", weighted_sum(PERFORMANCE_WEIGHTS)
    )


def salary_residuals(contracts: DataFrame) -> DataFrame:
    """Regress latest-season salaries on performance and flag positive residuals as ``overpaid``."""
    current = score_current_contracts(contracts).select(
        "row_id",
        "player_name",
        "team_name",
        "position",
        "age",
        "salary_m",
        "performance_score",
    )
    residuals = with_trend(
        current,
        "performance_score",
        "salary_m",
        fitted="expected_salary_m",
        residual="residual_m",
    )
    return residuals.selectExpr("*", "residual_m > 0 AS overpaid")


def best_value_per_team(contracts: DataFrame) -> DataFrame:
    """Return each team's current contract with the highest performance per million, compared at two decimal places."""
    scored = (
        score_current_contracts(contracts)
        .filter("team_name IS NOT NULL")
        .select(
            "league",
            "team_name",
            "row_id",
            "player_name",
            "position",
            "salary_m",
            "performance_score",
            ratio("performance_score", "salary_m", digits=2).alias("value_ratio"),
        )
    )
    return first_per_group(
        scored, ["league", "team_name"], [desc("value_ratio"), "row_id"]
    )
