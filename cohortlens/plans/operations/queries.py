"""Entry points for the five event operations staging feeds.

Only the mart job enforces the mart's constraints. The standalone reports read the feeds directly, removing exact
duplicates and excluding only records that have no match in a required dimension.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import new_scratch_path
from cohortlens.plans.operations import incidents, mart, reports
from cohortlens.plans.operations.schema import FEEDS, Staging
from cohortlens.sources.release import publish
from cohortlens.sources.tables import Source, publish_input_problems, read_table


def _load_staging_star(spark: SparkSession, source: Source) -> reports.StarSchema:
    return reports.StarSchema(Staging(spark, source), has_copies=True)


def event_mart_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the mart from the feeds, publish its eight business reports, and return the per-table load summary.

    Rejected records are written to ``quarantine`` with their rejection reasons. If ``database`` is given, the tables
    are also registered in the catalog.
    """
    with publish(spark, output) as release:
        publish_input_problems(release, source, *FEEDS)
        loaded = mart.load(Staging(spark, source), release)
        for name, report in reports.BUSINESS_REPORTS.items():
            release.write(name, partial(report, reports.StarSchema(loaded)))
    if database:
        mart.register_views(release, database)
    return release.read(mart.SUMMARY)


def incident_identity_append(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append incidents by quarter to a table with a gapless identity column starting at 1, and return that table.

    Reruns with the same ``output`` are idempotent: only new incidents are added, and existing identities are preserved.
    """
    feed = read_table(spark, source, "security_incidents")
    stored = incidents.append_by_quarter(
        feed, output or new_scratch_path(spark, "incidents")
    )
    return stored.select(
        "incident_id", "identity", "batch_no", "gate_id", "incident_type", "severity"
    )


def mart_constraint_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report every key, null, length and precision violation in the feeds, before the mart is loaded."""
    return mart.constraint_report(Staging(spark, source))


def mart_orphan_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report foreign keys in the feeds with no matching row in the referenced dimension."""
    return mart.orphan_report(Staging(spark, source))


def ticket_revenue_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return ticket sales with their tier name and face value, highest revenue first."""
    return reports.ticket_sales(_load_staging_star(spark, source))


def gate_wait_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank hourly gate readings by wait time to show where and when waits are longest."""
    return reports.gate_waits(_load_staging_star(spark, source))


def staffing_cost_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each crew's cost with its department, vendor and department total."""
    return reports.staffing_costs(_load_staging_star(spark, source))


def concessions_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate concession revenue and units by category across all gates."""
    return reports.concession_totals(_load_staging_star(spark, source))


def sponsor_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sponsorship revenue by sponsor, highest first."""
    return reports.sponsor_totals(_load_staging_star(spark, source))


def incident_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise security incidents and average response time by gate, type and severity, slowest first."""
    return reports.incident_responses(_load_staging_star(spark, source))


def budget_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare budgeted and actual spending for each budget line, largest overrun first."""
    return reports.budget_lines(_load_staging_star(spark, source))


def total_event_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return ticket, concession and sponsorship revenue totals, and the grand total."""
    return reports.revenue_totals(_load_staging_star(spark, source))


def gate_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each gate's security coverage and revenue with its attendance."""
    return reports.gate_activity(_load_staging_star(spark, source))
