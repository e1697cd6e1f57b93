"""Advertising price forecasts.

Price growth compounds, so a log-linear trend is fitted to each competition's yearly prices. All competitions
are fitted in one grouped aggregation.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame

from cohortlens.operators.correlation import compute_pair_statistics
from cohortlens.operators.rollup import join_summary, summarise
from cohortlens.plans.advertising.history import clean_finals

HORIZON_YEARS = 5
INTERVAL_COVERAGE = 0.95

# Parsing '16' as 1916 would backdate a modern price by a century and flatten the trend. No final was
# televised before 1940.
YEAR_PIVOT = 40

# Minimum years of history needed to estimate the residual variance for a prediction interval.
MIN_YEARS_FOR_INTERVAL = 5


def yearly_prices(broadcasts: DataFrame) -> DataFrame:
    """Compute the mean ``log_cost`` per competition and year, so duplicate finals give a year no extra weight.

    Excludes zero prices, whose logarithm is undefined, and years without four digits, which are data entry
    errors that would dominate the fit.
    """
    valid_df = clean_finals(broadcasts, YEAR_PIVOT).filter(
        "ad_cost > 0 AND year BETWEEN 1000 AND 9999"
    )
    return summarise(
        valid_df,
        ["competition", "year"],
        {"log_cost": "avg(ln(ad_cost))", "finals": "count(*)"},
    )


def count_excluded_finals(broadcasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Count each competition's unparseable or out-of-range finals excluded from ``prices`` (``finals_left_out``)."""
    input_df = broadcasts.selectExpr("competition", "1L AS n")
    used_df = prices.selectExpr("competition", "-finals AS n")
    return summarise(
        input_df.union(used_df), ["competition"], {"finals_left_out": "sum(n)"}
    )


def _student_t_quantile(dof_expr: str) -> str:
    """Build SQL for the interval's Student's t critical value, using the Cornish-Fisher expansion."""
    z = NormalDist().inv_cdf((1 + INTERVAL_COVERAGE) / 2)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return " + ".join(
        f"{term}D * pow({dof_expr}, {-power})" for power, term in enumerate(terms)
    )


def forecast(prices: DataFrame, horizon: int = HORIZON_YEARS) -> DataFrame:
    """Forecast prices with prediction intervals for ``horizon`` years after each competition's last observed year.

    With only one year of history, the price is carried forward unchanged.
    """
    standard_error = """sqrt(greatest(syy - slope * sxy, 0) / (n - 2)
        * (1 + 1 / n + try_divide(pow(year - mean_x, 2), sxx)))"""
    return (
        compute_pair_statistics(prices, [("year", "log_cost")], ["competition"])
        .selectExpr(
            "*",
            f"explode(sequence(1, {horizon})) AS years_ahead",
            "coalesce(slope, 0) AS growth",
        )
        .selectExpr("*", "bigint(max_x) + years_ahead AS year")
        .selectExpr(
            "*",
            "mean_y + growth * (year - mean_x) AS centre",
            f"IF(n < {MIN_YEARS_FOR_INTERVAL}, NULL, ({_student_t_quantile('n - 2')}) * {standard_error}) AS margin",
        )
        .selectExpr(
            "competition",
            "year",
            "years_ahead",
            "exp(centre) AS forecast_cost",
            "exp(centre - margin) AS cost_low",
            "exp(centre + margin) AS cost_high",
            "100 * expm1(growth) AS yearly_growth_pct",
            "n AS history_years",
        )
    )


def backtest(prices: DataFrame, horizon: int = HORIZON_YEARS) -> DataFrame:
    """Hold out each competition's last ``horizon`` years, forecast them, and report errors by ``years_ahead``.

    ``naive_error_pct`` is the baseline to beat: the error from carrying the last observed price forward.
    ``prices`` is scanned multiple times.
    """
    last_years_df = summarise(prices, ["competition"], {"last_year": "max(year)"})
    train_df = join_summary(prices, last_years_df, ["competition"]).filter(
        f"year <= last_year - {horizon}"
    )
    baseline_df = summarise(
        train_df, ["competition"], {"naive_cost": "exp(max_by(log_cost, year))"}
    )
    evaluation_df = (
        forecast(train_df, horizon)
        .join(baseline_df, "competition")
        .join(
            prices.selectExpr("competition", "year", "exp(log_cost) AS actual"),
            ["competition", "year"],
        )
    )
    return summarise(
        evaluation_df,
        ["years_ahead"],
        {
            "forecasts": "count(*)",
            "error_pct": "100 * avg(abs(forecast_cost / actual - 1))",
            "naive_error_pct": "100 * avg(abs(naive_cost / actual - 1))",
            "within_interval_pct": "100 * avg(int(actual BETWEEN cost_low AND cost_high))",
        },
    )
