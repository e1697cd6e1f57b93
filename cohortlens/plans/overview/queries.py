"""The entry point for the overview of ``appearances`` and ``broadcasts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import checkpoint
from cohortlens.plans.advertising import history
from cohortlens.plans.overview.tiles import headline_tiles
from cohortlens.plans.transfers import reports
from cohortlens.sources.release import publish
from cohortlens.sources.tables import Source, load_table, publish_input_problems

HEADLINE_PLAYERS = 10


def summary_dashboard_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the combined transfer-value and advertising overview as one JSON extract and return its KPI tiles."""
    finals = history.clean_finals(load_table(spark, source, "broadcasts"))
    with publish(spark, output, "json") as release:
        publish_input_problems(release, source, "appearances", "broadcasts")
        release.write("ad_series", finals)
        release.write(
            "network_means",
            lambda: history.network_costs(finals).filter("NOT is_shared"),
        )
        players = checkpoint(
            reports.summarise_players(load_table(spark, source, "appearances"))
        )
        release.write("tiles", lambda: headline_tiles(players, finals))
        release.write(
            "top_players",
            lambda: reports.get_most_valuable_players(players, HEADLINE_PLAYERS),
        )
        release.write("position_means", lambda: reports.position_means(players))
        release.write(
            "value_scatter", lambda: reports.get_most_valuable_players(players)
        )
    return release.read("tiles")
