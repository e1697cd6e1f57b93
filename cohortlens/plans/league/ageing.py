"""Model season-to-season price changes by age and performance, using player panel data.

The valuation's age factors are a heuristic. With several seasons they can be estimated instead: next season's log
price is regressed on this season's log price and performance, with one intercept per age band. The latest season with
a known outcome is held out, so that the model and the heuristic are both evaluated out of sample.

A panel has one row per ``player`` and ``season``, with ``age``, ``performance`` and ``price``. The player key may be a
struct, and other columns are passed through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, get, lead, log, struct, when

from cohortlens.execution import checkpoint
from cohortlens.functions.literals import nested_literal, from_records
from cohortlens.functions.numeric import band_factor, weighted_sum
from cohortlens.operators.ranking import Order, first_per_group
from cohortlens.operators.regression import LinearModel, error_metrics, compute_moments
from cohortlens.operators.reshape import filter_latest_period, nullify_non_finite
from cohortlens.operators.rollup import summarise
from cohortlens.plans.league.contracts import PERFORMANCE_WEIGHTS
from cohortlens.plans.valuation.deals import AGE_BANDS, OLDEST_FACTOR

PANEL_TYPES = {
    "season": "int",
    "age": "int",
    "performance": "double",
    "price": "double",
}

BAND_NAMES = ("under 21", "21 to 23", "24 to 29", "30 to 32", "33 and over")
FIXED_FACTORS = (*(band.factor for band in AGE_BANDS), OLDEST_FACTOR)
PRIME_BAND = BAND_NAMES.index("24 to 29")

# The prime age band is the reference category, so each other band's coefficient is the logarithm of its factor.
_INDICATORS = {
    band: f"_in_band_{band}" for band in range(len(BAND_NAMES)) if band != PRIME_BAND
}
_SLOPES = {"log_price": "_log_price", "performance": "performance"}
_FEATURES = [*_SLOPES.values(), *_INDICATORS.values()]
_FORECASTS = {
    "learned": "predicted_price",
    "fixed_factors": "heuristic_price",
    "unchanged": "price",
}


def contracts_to_panel(contracts: DataFrame) -> DataFrame:
    """Convert contracts to panel rows, using league and name as the player key and salary as the price."""
    return contracts.dropna(subset=["player_name", *PERFORMANCE_WEIGHTS]).select(
        *("row_id", struct("league", "player_name").alias("player"), "season", "age"),
        weighted_sum(PERFORMANCE_WEIGHTS).alias("performance"),
        F.col("salary_m").alias("price"),
    )


def panel_to_contracts(forecast: DataFrame) -> DataFrame:
    """Map forecasts for a :func:`contracts_to_panel` panel back to the contract table's column names."""
    return forecast.selectExpr(
        *(
            "row_id",
            "player.*",
            "season",
            "age",
            "price AS salary_m",
            "next_price AS next_salary_m",
            "split",
        ),
        *(
            "learned_age_factor",
            "predicted_price AS predicted_salary_m",
            "heuristic_price AS heuristic_salary_m",
        ),
    )


def cast_panel(df: DataFrame) -> DataFrame:
    """Cast the required columns to the panel's types. Failed casts and non-finite values become null."""
    if missing := sorted({"player", *PANEL_TYPES} - set(df.columns)):
        raise ValueError(f"The panel lacks the columns {', '.join(missing)}.")
    return nullify_non_finite(
        df.withColumns(
            {name: F.col(name).try_cast(dtype) for name, dtype in PANEL_TYPES.items()}
        )
    )


def with_outcomes(panel: DataFrame, order_by: Order) -> DataFrame:
    """Keep the first complete row with a positive price per player and season, and add ``next_price`` and ``split``.

    The split is 'open' if the following season has no price, 'test' for the latest season with any known outcome, and
    'train' before that. Duplicates are pruned before the shuffle, so a player's window holds one row per season.
    """
    valid = panel.dropna(subset=["player", *PANEL_TYPES]).filter("price > 0")
    deduplicated = first_per_group(valid, ["player", "season"], order_by)
    next_row = lead(struct("season", "price")).over(
        Window.partitionBy("player").orderBy("season")
    )
    is_consecutive = next_row["season"] == F.col("season").cast("bigint") + 1
    labelled = checkpoint(
        deduplicated.withColumn("next_price", when(is_consecutive, next_row["price"]))
    )
    test_season = (
        labelled.filter("next_price IS NOT NULL").agg(F.max("season")).first()[0]
    )
    split = (
        when(F.col("next_price").isNull(), "open")
        .when(F.col("season") == test_season, "test")
        .otherwise("train")
    )
    return labelled.withColumn("split", split)


def _age_band_index() -> Column:
    """Return the index of each row's age band in ``BAND_NAMES``."""
    indexed_bands = [
        band._replace(factor=index) for index, band in enumerate(AGE_BANDS)
    ]
    return band_factor(F.col("age"), indexed_bands, len(AGE_BANDS))


def _with_features(df: DataFrame) -> DataFrame:
    indicators = {
        name: (_age_band_index() == band).cast("double")
        for band, name in _INDICATORS.items()
    }
    return df.withColumns({"_log_price": log("price"), **indicators})


@dataclass(frozen=True)
class AgeCurve:
    """Fitted model and training row counts per band. An empty band prevents a unique fit, so all estimates are null."""

    model: LinearModel
    band_rows: list[int]

    @classmethod
    def fit(cls, labelled: DataFrame) -> AgeCurve:
        """Fit a least-squares model in a single pass over the 'train' rows from :func:`with_outcomes`."""
        training = _with_features(labelled.filter("split = 'train'")).withColumn(
            "_outcome", log("next_price")
        )
        stats = compute_moments(training, [*_FEATURES, "_outcome"])
        counts = {
            band: round(stats.rows * stats.means[stats.columns.index(col)])
            for band, col in _INDICATORS.items()
        }
        counts[PRIME_BAND] = stats.rows - sum(counts.values())
        return cls(
            stats.fit(_FEATURES, "_outcome"),
            [count for _, count in sorted(counts.items())],
        )

    def _log_factors(self) -> list[float | None]:
        baseline = None if self.model.intercept is None else 0.0
        return [
            self.model.coefficients.get(_INDICATORS.get(band), baseline)
            for band in range(len(BAND_NAMES))
        ]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the two slopes and each band's intercept, one row per ``term``."""
        terms = {
            term: self.model.coefficients[feature] for term, feature in _SLOPES.items()
        }
        for name, offset in zip(BAND_NAMES, self._log_factors()):
            terms[f"age {name}"] = (
                None if offset is None else self.model.intercept + offset
            )
        records = [(term, value, self.model.rows) for term, value in terms.items()]
        return from_records(
            spark, records, "term string, coefficient double, training_rows bigint"
        )

    def factors(self, spark: SparkSession) -> DataFrame:
        """Return each band's fixed factor and its learned factor relative to the prime age band."""
        records = zip(BAND_NAMES, self.band_rows, FIXED_FACTORS, self._log_factors())
        bands = from_records(
            spark,
            records,
            "age_band string, training_rows bigint, fixed_factor double, log double",
        )
        return nullify_non_finite(
            bands.selectExpr("* EXCEPT (log)", "exp(log) AS learned_factor")
        )

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add the ``learned_age_factor``, the model's ``predicted_price`` and the fixed-factor ``heuristic_price``."""
        forecasts = {
            "learned_age_factor": exp(
                get(
                    nested_literal(self._log_factors(), "array<double>"),
                    _age_band_index(),
                )
            ),
            "predicted_price": exp(self.model.prediction()),
            "heuristic_price": F.col("price")
            * band_factor(F.col("age"), AGE_BANDS, OLDEST_FACTOR),
        }
        return nullify_non_finite(
            _with_features(df)
            .withColumns(forecasts)
            .drop("_log_price", *_INDICATORS.values())
        )


def held_out_errors(forecast: DataFrame) -> DataFrame:
    """Compute test-season error metrics for each ``method``: 'learned', 'fixed_factors' and 'unchanged'."""
    methods = ", ".join(
        f"'{method}', {column}" for method, column in _FORECASTS.items()
    )
    test = forecast.filter("split = 'test'").selectExpr(
        "next_price", f"explode(map({methods})) AS (method, forecast)"
    )
    metrics = {
        "test_rows": "count(forecast)",
        **error_metrics("next_price", "forecast"),
        "mean_log_error": "avg(abs(ln(forecast) - ln(next_price)))",
    }
    return nullify_non_finite(summarise(test, ["method"], metrics))


def projections(forecast: DataFrame) -> DataFrame:
    """Return the latest season's players with their forecasts for the ``projected_season``."""
    latest = filter_latest_period(forecast, "season").drop("next_price", "split")
    return latest.withColumn("projected_season", F.col("season").cast("bigint") + 1)
