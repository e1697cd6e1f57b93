"""Team revenue, ticket pricing and payroll efficiency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cohortlens.functions.aggregates import stable_mean
from cohortlens.functions.numeric import ratio
from cohortlens.operators.correlation import compute_pair_statistics
from cohortlens.operators.ranking import number_rows
from cohortlens.operators.reshape import attach_totals, filter_latest_period
from cohortlens.operators.rollup import summarise

REVENUE_SOURCES = (
    "ticket_revenue_m",
    "sponsorship_revenue_m",
    "media_revenue_m",
    "merch_revenue_m",
)

_PRICING_COLUMNS = (
    "row_id",
    "league",
    "team_name",
    "market_size",
    "season",
    "avg_attendance_pct",
    "avg_ticket_price",
    "total_revenue_m",
)


def pricing_and_efficiency(team_seasons: DataFrame) -> DataFrame:
    """Return the latest season's prices and attendance, with teams ranked by wins per million of payroll."""
    efficiency = ratio("wins", "payroll_m", digits=3).alias("wins_per_payroll_m")
    latest = filter_latest_period(team_seasons, "season").select(
        *_PRICING_COLUMNS, "wins", "payroll_m", efficiency
    )
    return number_rows(
        latest, [desc("wins_per_payroll_m"), "row_id"], name="efficiency_place"
    )


def pricing_signals(team_seasons: DataFrame) -> DataFrame:
    """Compare each team's latest-season ticket price and attendance with the season means.

    Higher attendance at a lower price is labelled 'room_to_raise', and the reverse 'overpriced'. Others are 'in_line'.
    """
    latest = filter_latest_period(team_seasons, "season").select(*_PRICING_COLUMNS)
    averages = {
        "mean_attendance_pct": expr(stable_mean("avg_attendance_pct")),
        "mean_ticket_price": expr(stable_mean("avg_ticket_price")),
    }
    return attach_totals(latest, averages).selectExpr(
        "*",
        """CASE
            WHEN avg_attendance_pct > mean_attendance_pct AND avg_ticket_price < mean_ticket_price THEN 'room_to_raise'
            WHEN avg_attendance_pct < mean_attendance_pct AND avg_ticket_price > mean_ticket_price THEN 'overpriced'
            WHEN avg_attendance_pct IS NOT NULL AND avg_ticket_price IS NOT NULL THEN 'in_line'
        END AS signal""",
    )


def revenue_by_source(team_seasons: DataFrame) -> DataFrame:
    """Unpivot the latest season's revenue to one row per team and revenue source, keeping null amounts."""
    return (
        filter_latest_period(team_seasons, "season")
        .unpivot(
            ["row_id", "league", "team_name", "season"],
            list(REVENUE_SOURCES),
            "revenue_type",
            "amount_m",
        )
        .select("row_id", "revenue_type", "league", "team_name", "season", "amount_m")
    )


def fit_payroll_win_trend(team_seasons: DataFrame) -> DataFrame:
    """Fit a least-squares regression of win rate on payroll across all seasons."""
    trend = compute_pair_statistics(team_seasons, [("payroll_m", "win_pct")])
    return trend.selectExpr("n AS team_seasons", "slope", "intercept", "r2")


def income_by_market(team_seasons: DataFrame) -> DataFrame:
    """Compute mean operating income per season and market size."""
    keys = ["season", "market_size"]
    measures = {
        "team_seasons": "count(*)",
        "avg_operating_income_m": stable_mean("operating_income_m"),
    }
    return summarise(team_seasons.dropna(subset=keys), keys, measures)
