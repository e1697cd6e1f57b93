"""Entry points for the transfer reports on ``appearances``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.profiling import profile_columns, value_counts
from cohortlens.operators.reshape import nullify_non_finite
from cohortlens.plans.appearances.checks import numeric_summary
from cohortlens.plans.transfers import reports
from cohortlens.sources.release import publish
from cohortlens.sources.tables import (
    Source,
    load_table,
    publish_input_problems,
    read_table,
)


def _load_player_summary(spark: SparkSession, source: Source) -> DataFrame:
    return reports.summarise_players(load_table(spark, source, "appearances"))


def transfer_value_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Profile appearances and publish the transfer reports. Return each player's market value and performance."""
    raw = read_table(spark, source, "appearances")
    appearances = nullify_non_finite(raw)
    with publish(spark, output) as release:
        publish_input_problems(release, source, "appearances")
        release.write("missing_values", lambda: profile_columns(raw))
        release.write("numeric_summary", lambda: numeric_summary(appearances))
        release.write(
            "position_counts", lambda: value_counts(appearances, ["position"])
        )
        summary = release.store("players", reports.summarise_players(appearances))
        release.write("top_players", lambda: reports.get_most_valuable_players(summary))
        release.write("position_means", lambda: reports.position_means(summary))
        release.write("elite_scorers", lambda: reports.filter_elite_players(summary))
    return summary


def top_players_by_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 100 players by market value, with their performance statistics."""
    return reports.get_most_valuable_players(_load_player_summary(spark, source))


def position_market_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average player market value by position."""
    return reports.position_means(_load_player_summary(spark, source))


def elite_scorers(spark: SparkSession, source: Source) -> DataFrame:
    """Return players with at least 10 goals and a market value of at least 50 million."""
    return reports.filter_elite_players(_load_player_summary(spark, source))
