"""Entry points for ``team_seasons``, ``player_contracts`` and ``league_workbooks``.

"The latest season" is always the maximum across the whole table, so leagues whose data ends earlier are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import checkpoint
from cohortlens.operators.distribution import describe
from cohortlens.operators.reshape import numeric_columns
from cohortlens.plans.league import ageing, contracts, finances, ledgers
from cohortlens.sources.release import publish
from cohortlens.sources.tables import (
    Source,
    load_table,
    publish_input_problems,
    read_schemaless_table,
    read_table,
)


def league_business_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the business reports and return the latest season's pricing, demand and payroll efficiency."""
    team_seasons = load_table(spark, source, "team_seasons")
    player_contracts = load_table(spark, source, "player_contracts")
    with publish(spark, output) as release:
        publish_input_problems(release, source, "team_seasons", "player_contracts")
        release.write(
            "pricing_and_efficiency",
            lambda: finances.pricing_and_efficiency(team_seasons),
        )
        release.write("revenue_mix", lambda: finances.revenue_by_source(team_seasons))
        release.write(
            "market_income_trend", lambda: finances.income_by_market(team_seasons)
        )
        release.write(
            "payroll_win_trend", lambda: finances.fit_payroll_win_trend(team_seasons)
        )
        release.write(
            "salary_performance_residuals",
            lambda: contracts.salary_residuals(player_contracts),
        )
        release.write(
            "best_contract_per_team",
            lambda: contracts.best_value_per_team(player_contracts),
        )
    return release.read("pricing_and_efficiency")


def workbook_ingest_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load each workbook's three sheets into typed tables, report any problems, and return the contract rows."""
    reader = ledgers.create_reader(*ledgers.SHEET_SCHEMAS)
    decoded = checkpoint(reader.decode(read_table(spark, source, "league_workbooks")))
    with publish(spark, output) as release:
        release.write("problems", lambda: ledgers.problems(reader.catalog(decoded)))
        for sheet in ledgers.SHEET_SCHEMAS:
            release.write(sheet, ledgers.build_sheet_table(reader, decoded, sheet))
    return release.read(ledgers.CONTRACTS)


def age_curve_panel_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    panel: DataFrame | None = None,
) -> DataFrame:
    """Fit a salary age curve, evaluate it against the fixed age factors, and forecast the next season.

    Returns one row per player and season with its outcome and both forecasts. To model other prices, such as yearly
    market values, pass a ``panel`` as described in :mod:`.ageing`, or a "panel" table path in ``source``. The panel is
    deduplicated by player and season, keeping the lowest ``row_id`` if that column exists, otherwise the lowest price.
    """
    if panel is None and isinstance(source, Mapping) and "panel" in source:
        panel = read_schemaless_table(spark, source, "panel")
    with publish(spark, output) as release:
        if panel is None:
            publish_input_problems(release, source, "player_contracts")
            typed_panel = ageing.contracts_to_panel(
                load_table(spark, source, "player_contracts")
            )
        else:
            typed_panel = ageing.cast_panel(panel)
        order_by = [
            name
            for name in ("row_id", "price", "performance", "age")
            if name in typed_panel.columns
        ]
        labelled = ageing.with_outcomes(typed_panel, order_by)
        curve = ageing.AgeCurve.fit(labelled)
        forecast = release.store("forecasts", curve.forecast(labelled))
        release.write("coefficients", curve.coefficients(spark))
        release.write("age_factors", curve.factors(spark))
        release.write("test_errors", ageing.held_out_errors(forecast))
        release.write("projections", ageing.projections(forecast))
    return ageing.panel_to_contracts(forecast) if panel is None else forecast


def revenue_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's latest-season revenue, one row per revenue source."""
    return finances.revenue_by_source(load_table(spark, source, "team_seasons"))


def pricing_vs_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Flag teams whose ticket prices are high or low relative to attendance."""
    return finances.pricing_signals(load_table(spark, source, "team_seasons"))


def payroll_win_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Regress win rate on payroll across all seasons."""
    return finances.fit_payroll_win_trend(load_table(spark, source, "team_seasons"))


def market_income_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean operating income per season and market size."""
    return finances.income_by_market(load_table(spark, source, "team_seasons"))


def contract_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the contracts: counts, teams, veterans, scoring and the highest-paid player."""
    return contracts.overview(load_table(spark, source, "player_contracts"))


def contract_numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for seasons, ages, player statistics and salaries."""
    player_contracts = load_table(spark, source, "player_contracts").drop("row_id")
    return describe(player_contracts, numeric_columns(player_contracts))


def contract_search(
    spark: SparkSession,
    source: Source,
    name_fragment: str = "vane",
    positions: Sequence[str] = ("PG", "SG"),
) -> DataFrame:
    """Filter contracts by a substring of the player's name and a list of positions."""
    return contracts.search(
        load_table(spark, source, "player_contracts"), name_fragment, positions
    )


def salary_performance_residuals(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the latest season's contracts as overpaid or not, based on a regression of salary on performance."""
    return contracts.salary_residuals(load_table(spark, source, "player_contracts"))


def best_contract_per_team(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's most cost-effective player in the latest season."""
    return contracts.best_value_per_team(load_table(spark, source, "player_contracts"))


def workbook_sheet_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each workbook's sheets and their row counts for inspection before loading."""
    reader = ledgers.create_reader()
    return reader.catalog(
        reader.decode(read_table(spark, source, "league_workbooks"))
    ).selectExpr(
        "workbook_id",
        "sheet_no",
        "file_name",
        "sheet_name",
        "data_rows",
        "problem IS NULL AS readable",
    )


def workbook_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Return the teams listed in the workbooks, with city, market size and arena capacity."""
    return ledgers.read_sheet(
        read_table(spark, source, "league_workbooks"), ledgers.TEAMS
    )


def workbook_table_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each workbook's contract sheet against its league's exported contract table."""
    workbooks = read_table(spark, source, "league_workbooks")
    sheet_rows = ledgers.read_sheet(workbooks, ledgers.CONTRACTS, check_others=True)
    return ledgers.reconcile_contracts(
        workbooks, sheet_rows, load_table(spark, source, "player_contracts")
    )
