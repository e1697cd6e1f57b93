"""Entry points for ``season_documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import checkpoint
from cohortlens.plans.seasons import panels
from cohortlens.sources.release import publish
from cohortlens.sources.tables import Source, read_table


def _load_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    return panels.compute_subtotals(read_table(spark, source, "season_documents"))


def season_dashboard_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each document's panels, per season and across all seasons, and return the headline KPIs."""
    subtotals = checkpoint(_load_subtotals(spark, source))
    with publish(spark, output) as release:
        release.write("unreadable_documents", lambda: panels.unreadable(subtotals))
        release.write("headlines", lambda: panels.headlines(subtotals))
        release.write("revenue", lambda: panels.revenue_breakdown(subtotals))
        release.write("opponents", lambda: panels.opponents(subtotals))
        release.write(
            "capacity_by_season", lambda: panels.capacity_by_season(subtotals)
        )
    return release.read("headlines").drop("attendance_label")


def season_revenue_breakdown(
    spark: SparkSession, source: Source, selection: str | int | None = None
) -> DataFrame:
    """Return ticket revenue by tier and gameday revenue by category, optionally filtered to one selection."""
    return panels.filter_by_selection(
        panels.revenue_breakdown(_load_subtotals(spark, source)), selection
    )


def opponent_attendance(
    spark: SparkSession, source: Source, selection: str | int | None = None
) -> DataFrame:
    """Return games and attendance by opponent in alphabetical order with a total row, optionally for one selection."""
    return panels.filter_by_selection(
        panels.opponents(_load_subtotals(spark, source)), selection
    )


def season_capacity_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each school's average stadium occupancy per season."""
    return panels.capacity_by_season(_load_subtotals(spark, source))
