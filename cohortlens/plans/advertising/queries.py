"""Entry points for the advertising reports on ``broadcasts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.execution import checkpoint
from cohortlens.operators.profiling import profile_columns
from cohortlens.operators.reshape import attach_totals, nullify_non_finite
from cohortlens.plans.advertising import forecast, history
from cohortlens.sources.release import publish
from cohortlens.sources.tables import (
    Source,
    load_table,
    publish_input_problems,
    read_table,
)


def _finals(spark: SparkSession, source: Source) -> DataFrame:
    return history.clean_finals(load_table(spark, source, "broadcasts"))


def ad_history_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the broadcast history, quarantine invalid rows, publish the reports and return the cleaned finals."""
    raw_df = read_table(spark, source, "broadcasts")
    broadcasts = nullify_non_finite(raw_df)
    with publish(spark, output) as release:
        publish_input_problems(release, source, "broadcasts")
        release.write("missing_values", lambda: profile_columns(raw_df))
        release.write("quarantine", lambda: history.rejected_finals(broadcasts))
        finals = release.store("finals", history.clean_finals(broadcasts))
        release.write("key_facts", lambda: history.key_facts(finals))
        release.write("costliest_finals", lambda: history.top_finals_by_ad_cost(finals))
        release.write("network_costs", lambda: history.network_costs(finals))
    return finals


def ad_rejected_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return finals with a missing or unparseable date, cost or viewer count, along with the rejection reasons."""
    return history.rejected_finals(load_table(spark, source, "broadcasts"))


def ad_key_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise prices and viewership per competition, including price growth from its first final to its last."""
    return history.key_facts(_finals(spark, source))


def costliest_broadcasts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten finals by ad cost for each competition."""
    return history.top_finals_by_ad_cost(_finals(spark, source))


def network_ad_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of finals and mean ad cost per network. The mean is null for shared broadcasts."""
    return history.network_costs(_finals(spark, source))


def ad_cost_forecast(
    spark: SparkSession, source: Source, horizon: int = forecast.HORIZON_YEARS
) -> DataFrame:
    """Forecast each competition's 30-second ad cost for ``horizon`` years, with a 95% prediction interval.

    ``finals_left_out`` counts the excluded rows. A competition with no valid rows gets one row with a null forecast.
    """
    broadcasts = read_table(spark, source, "broadcasts")
    prices = checkpoint(forecast.yearly_prices(broadcasts))
    return forecast.forecast(prices, horizon).join(
        forecast.count_excluded_finals(broadcasts, prices), "competition", "right"
    )


def ad_forecast_backtest(
    spark: SparkSession, source: Source, horizon: int = forecast.HORIZON_YEARS
) -> DataFrame:
    """Backtest the forecast on the last ``horizon`` years, using the last observed price as a naive baseline."""
    broadcasts = read_table(spark, source, "broadcasts")
    prices = checkpoint(forecast.yearly_prices(broadcasts))
    excluded_total = {"finals_left_out": F.sum("finals_left_out")}
    return attach_totals(
        forecast.backtest(prices, horizon),
        excluded_total,
        over=forecast.count_excluded_finals(broadcasts, prices),
    )
