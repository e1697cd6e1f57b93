"""Two models of a player's log market value: an interpretable linear regression and a random forest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from cohortlens.execution import checkpoint, run_concurrently
from cohortlens.functions.literals import from_records
from cohortlens.operators.forest import Forest, ForestSettings, fit_forest
from cohortlens.operators.regression import (
    LinearModel,
    error_metrics,
    one_hot_encode,
    is_held_out,
    compute_moments,
)
from cohortlens.operators.reshape import union_tagged
from cohortlens.operators.rollup import summarise
from cohortlens.plans.appearances.columns import POSITIONS

NUMERIC_FEATURES = (
    "goals_p90",
    "assists_p90",
    "xg_p90",
    "xa_p90",
    "shots_on_target_p90",
    "key_passes_p90",
    "pass_accuracy",
    "player_rating",
    "performance_score",
    "age",
    "matches_played",
)
# Defender sorts first alphabetically, so it is the reference category for one-hot encoding.
FEATURES = (*NUMERIC_FEATURES, "pos_forward", "pos_goalkeeper", "pos_midfielder")
TARGET = "log_market_value"
SPLIT_SEED = 42

LINEAR = "linear_regression"
FOREST = "random_forest"
BEST = "best"
_MODEL_ALIASES = {
    "linear": LINEAR,
    LINEAR: LINEAR,
    "forest": FOREST,
    FOREST: FOREST,
    BEST: BEST,
}


def prepare_model_inputs(players: DataFrame) -> DataFrame:
    """Return eligible players with their details, features, target and 80/20 train/test split flag.

    A player needs a known position, a non-negative market value and every numeric feature. The target is
    log-transformed so that a few high-value outliers do not dominate the fit.
    """
    eligible_players = players.filter(col("position").isin(*POSITIONS)).filter(
        "market_value_eur >= 0"
    )
    return (
        eligible_players.select(
            "player_id",
            "player_name",
            "team",
            "position",
            "market_value_eur",
            *NUMERIC_FEATURES,
        )
        .dropna(subset=NUMERIC_FEATURES)
        .withColumns(
            {
                **one_hot_encode("position", POSITIONS, "pos_"),
                TARGET: log1p("market_value_eur"),
                "is_test": is_held_out("player_id", SPLIT_SEED),
            }
        )
    )


def train_linear(model_inputs: DataFrame) -> LinearModel:
    """Fit a least-squares linear regression on the training set."""
    return compute_moments(model_inputs.filter("NOT is_test"), [*FEATURES, TARGET]).fit(
        FEATURES, TARGET
    )


def train_forest(model_inputs: DataFrame, settings: ForestSettings) -> Forest:
    """Fit a random forest on the training set."""
    return fit_forest(
        model_inputs.filter("NOT is_test"), "player_id", FEATURES, TARGET, settings
    )


def build_coefficient_table(spark: SparkSession, linear: LinearModel) -> DataFrame:
    """Return the intercept and each feature's unstandardised coefficient."""
    rows = [
        (term, coefficient, linear.rows) for term, coefficient in linear.terms().items()
    ]
    return from_records(
        spark, rows, "term string, coefficient double, train_players bigint"
    )


def build_importance_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Rank the random forest's features by descending importance."""
    ranked = sorted(forest.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [(*item, rank) for rank, item in enumerate(ranked, start=1)]
    return from_records(spark, rows, "feature string, importance double, place int")


def _resolve_model_name(alias: str) -> str:
    if alias not in _MODEL_ALIASES:
        raise ValueError(f"model must be one of {', '.join(_MODEL_ALIASES)}.")
    return _MODEL_ALIASES[alias]


@dataclass(frozen=True)
class CandidateModels:
    """Both fitted models and their checkpointed inputs, with a log-scale prediction column named after each model."""

    linear: LinearModel
    forest: Forest
    rows: DataFrame

    @classmethod
    def fit(cls, model_inputs: DataFrame, settings: ForestSettings) -> CandidateModels:
        model_inputs = checkpoint(model_inputs)
        training_tasks = [
            lambda: train_linear(model_inputs),
            lambda: train_forest(model_inputs, settings),
        ]
        linear, forest = run_concurrently(
            model_inputs.sparkSession, lambda task: task(), training_tasks
        )
        return cls(
            linear,
            forest,
            checkpoint(
                forest.predict(model_inputs, FOREST).withColumn(
                    LINEAR, linear.prediction()
                )
            ),
        )

    def comparison(self) -> DataFrame:
        """Compute both models' error metrics on the test set."""
        split_sizes = {
            "train_players": f"{self.linear.rows}L",
            "test_players": "count(*)",
        }
        metrics_by_model = {
            name: summarise(
                self.rows.filter("is_test"),
                [],
                {**split_sizes, **error_metrics(TARGET, name, log_target=True)},
            )
            for name in (LINEAR, FOREST)
        }
        return union_tagged(metrics_by_model, "model").withColumnsRenamed(
            {"mae": "mae_eur", "rmse": "rmse_eur"}
        )

    def choose(self, model: str) -> str:
        """Resolve 'linear', 'forest' or 'best' to a model name. Linear is best only if it wins on MAE, RMSE and R2."""
        if _resolve_model_name(model) != BEST:
            return _resolve_model_name(model)
        linear_losses, forest_losses = (
            self.comparison()
            .orderBy("model")
            .selectExpr("mae_eur", "rmse_eur", "-r2")
            .collect()
        )
        linear_is_better = None not in (*linear_losses, *forest_losses) and all(
            a < b for a, b in zip(linear_losses, forest_losses)
        )
        return LINEAR if linear_is_better else FOREST

    def predictions(self, model_name: str) -> DataFrame:
        """Return the rows with the given model's predictions in ``predicted_log``."""
        return self.rows.withColumn("predicted_log", col(model_name))


def predictions(
    model_inputs: DataFrame, model: str, settings: ForestSettings
) -> DataFrame:
    """Add ``predicted_log`` from the 'linear', 'forest' or 'best' model, fitting only the models required."""
    if _resolve_model_name(model) == BEST:
        candidates = CandidateModels.fit(model_inputs, settings)
        return candidates.predictions(candidates.choose(BEST))
    model_inputs = checkpoint(model_inputs)
    if _resolve_model_name(model) == LINEAR:
        return model_inputs.withColumn(
            "predicted_log", train_linear(model_inputs).prediction()
        )
    return train_forest(model_inputs, settings).predict(model_inputs, "predicted_log")
