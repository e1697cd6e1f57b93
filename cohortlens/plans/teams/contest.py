"""Compare attacking and possession features as predictors of a team's market value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, posexplode, struct

from cohortlens.functions.literals import from_records
from cohortlens.operators.regression import (
    LinearModel,
    error_metrics,
    is_held_out,
    compute_subset_moments,
)
from cohortlens.operators.rollup import summarise
from cohortlens.plans.teams.screening import TARGET

# Feature sets for the two models. Each feature is a per-appearance team mean.
MODEL_FEATURES = {
    "attacking": (
        "goals",
        "assists",
        "shots",
        "expected_goals_xg",
        "expected_assists_xa",
        "successful_dribbles",
    ),
    "possession": (
        "key_passes",
        "successful_passes",
        "avg_pass_accuracy",
        "avg_save_percentage",
        "red_cards",
    ),
}
FEATURES = tuple(chain(*MODEL_FEATURES.values()))

SEED = 42
STABILITY_SEEDS = tuple(range(SEED, SEED + 5))


@dataclass(frozen=True)
class ModelComparison:
    """Both models fitted on the same train/test split for each seed.

    The ``entrant`` column identifies a (seed, model) pair. Broadcast and window inputs have only one row per pair.
    """

    teams: DataFrame
    fits: Mapping[tuple[int, str], LinearModel]

    @classmethod
    def run(
        cls, team_means: DataFrame, seeds: Sequence[int] = (SEED,)
    ) -> ModelComparison:
        """Fit every model for every seed in a single pass, first dropping teams missing any feature or the target."""
        columns = [*FEATURES, TARGET]
        teams = team_means.select("team", *columns).dropna()
        train_moments = compute_subset_moments(
            teams, columns, [~is_held_out("team", seed) for seed in seeds]
        )
        fits = {
            (seed, model_name): moments.fit(features, TARGET)
            for seed, moments in zip(seeds, train_moments)
            for model_name, features in MODEL_FEATURES.items()
        }
        return cls(teams, fits)

    def _entrants(self) -> DataFrame:
        rows = [
            (index, *fit_key, fit.rows)
            for index, (fit_key, fit) in enumerate(self.fits.items())
        ]
        return from_records(
            self.teams.sparkSession,
            rows,
            "entrant int, seed int, model string, train_teams bigint",
        )

    def _held_out_predictions(self) -> DataFrame:
        prediction_structs = [
            struct(
                is_held_out("team", seed).alias("held_out"),
                fit.prediction().alias("predicted"),
            )
            for (seed, _), fit in self.fits.items()
        ]
        return (
            self.teams.select(
                "team",
                TARGET,
                posexplode(array(*prediction_structs)).alias("entrant", "outcome"),
            )
            .filter("outcome.held_out")
            .selectExpr(
                "entrant",
                "team",
                f"{TARGET} AS actual",
                "outcome.predicted AS predicted",
            )
        )

    def coefficients(self) -> DataFrame:
        """Return each fitted model's intercept and coefficients, in euros per unit of the feature."""
        rows = [
            (*fit_key, *term)
            for fit_key, fit in self.fits.items()
            for term in fit.terms().items()
        ]
        return from_records(
            self.teams.sparkSession,
            rows,
            "seed int, model string, term string, coefficient double",
        )

    def residuals(self) -> DataFrame:
        """Return each held-out team's actual and predicted mean market value and the residual, per fitted model."""
        predictions = self._held_out_predictions().join(
            broadcast(self._entrants()), "entrant"
        )
        return predictions.selectExpr(
            "seed",
            "model",
            "team",
            "actual",
            "predicted",
            "actual - predicted AS residual",
        )

    def metrics(self) -> DataFrame:
        """Return each fitted model's test error metrics; null if the fit is not unique or the test set is empty."""
        metric_exprs = {
            "test_teams": "count(*)",
            **error_metrics("actual", "predicted"),
        }
        test_metrics = summarise(
            self._held_out_predictions(), ["entrant"], metric_exprs
        )
        return (
            self._entrants()
            .join(broadcast(test_metrics), "entrant", "left")
            .drop("entrant")
            .fillna(0, ["test_teams"])
        )

    def standings(self) -> DataFrame:
        """Return :meth:`metrics`, flagging the model with the higher R-squared per seed and counting wins per model."""
        return (
            self.metrics()
            .selectExpr(
                "*",
                "coalesce(r2 > min(r2) OVER (PARTITION BY seed), false) AS is_winner",
            )
            .selectExpr(
                "*", "int(count_if(is_winner) OVER (PARTITION BY model)) AS seeds_won"
            )
        )
