"""Entry points for valuing the players in ``appearances``.

The random forest is deterministic given its training rows and settings, so all entry points that fit it are consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, lit

from cohortlens.execution import checkpoint
from cohortlens.operators.forest import ForestSettings
from cohortlens.operators.profiling import profile_columns
from cohortlens.operators.reshape import nullify_non_finite
from cohortlens.plans.appearances import checks
from cohortlens.plans.players import market, scores
from cohortlens.plans.players.rollup import build_player_table
from cohortlens.plans.valuation import deals, extract, models
from cohortlens.plans.valuation.study import ValuationAnalysis
from cohortlens.sources.release import publish
from cohortlens.sources.tables import (
    Source,
    load_table,
    publish_input_problems,
    read_table,
)

FOREST_SETTINGS = ForestSettings(trees=300, depth=8, seed=42)


def _load_model_inputs(spark: SparkSession, source: Source) -> DataFrame:
    attribute_columns = ["player_name", "team", "position"]
    return models.prepare_model_inputs(
        build_player_table(load_table(spark, source, "appearances"), attribute_columns)
    )


def player_valuation_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    forest: ForestSettings = FOREST_SETTINGS,
    model: str = "forest",
    weights: scores.Weights = scores.WEIGHTS,
) -> DataFrame:
    """Validate, score and value players from match data. Return each player's projection and gap to market value.

    ``model`` selects the projection model: 'forest', 'linear' or 'best'. Data quality findings are published
    alongside the results and do not fail the job.
    """
    raw_df = read_table(spark, source, "appearances")
    with publish(spark, output) as release:
        publish_input_problems(release, source, "appearances")
        release.write(
            "missing_values",
            lambda: profile_columns(raw_df).filter("missing_count > 0"),
        )
        checked_df = checkpoint(
            scores.scorable_players(
                nullify_non_finite(raw_df), extra=[checks.player_checks]
            )
        )
        release.write(
            "market_value_constancy",
            lambda: checks.check_market_value_constancy(checked_df),
        )
        release.write("supplied_totals", lambda: checks.supplied_totals(checked_df))
        analysis = ValuationAnalysis.of(
            checked_df.drop(*checks.CHECK_COLUMNS), forest, model, weights
        )
        release.write("players", analysis.players)
        release.write("teams", analysis.teams)
        release.write("leaderboards", lambda: scores.leaderboards(analysis.players))
        release.write(
            "rating_agreement", lambda: market.rating_agreement(analysis.players)
        )
        release.write(
            "value_correlations", lambda: market.value_correlations(analysis.players)
        )
        release.write("model_comparison", analysis.rivals.comparison)
        release.write(
            "linear_coefficients",
            lambda: models.build_coefficient_table(spark, analysis.rivals.linear),
        )
        release.write(
            "feature_importance",
            lambda: models.build_importance_table(spark, analysis.rivals.forest),
        )
        release.write("valuations", analysis.valuations)
        release.write(
            "deal_boards", lambda: deals.build_leaderboards(analysis.projected)
        )
        release.write(
            "squad_rankings", lambda: deals.squad_rankings(analysis.projected)
        )
    return release.read("valuations")


def valuation_extract_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    forest: ForestSettings = FOREST_SETTINGS,
    model: str = "forest",
    weights: scores.Weights = scores.WEIGHTS,
) -> DataFrame:
    """Publish one model's valuation as JSON dashboard panels and return the entries of every list."""
    appearances_df = load_table(spark, source, "appearances")
    analysis = ValuationAnalysis.of(
        checkpoint(scores.scorable_players(appearances_df)), forest, model, weights
    )
    with publish(spark, output, "json") as release:
        publish_input_problems(release, source, "appearances")
        for name, panel in extract.build_panels(appearances_df, analysis).items():
            release.write(name, panel)
    return extract.read_list_entries(release)


def best_model_projection_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    forest: ForestSettings = FOREST_SETTINGS,
    model: str = "best",
) -> DataFrame:
    """Select the linear model or the random forest by holdout performance, then publish and return its projections.

    Both models' predictions are included, and neither is refitted after selection. Set ``model`` to force either one.
    """
    candidates = models.CandidateModels.fit(_load_model_inputs(spark, source), forest)
    selected_model = candidates.choose(model)
    projected_df = deals.add_value_projections(candidates.predictions(selected_model))
    output_df = projected_df.select(
        "player_id",
        "is_test",
        "market_value_eur",
        expm1(models.LINEAR).alias("linear_value"),
        expm1(models.FOREST).alias("forest_value"),
        lit(selected_model).alias("model"),
        *deals.PROJECTION_COLUMNS,
    )
    with publish(spark, output) as release:
        publish_input_problems(release, source, "appearances")
        release.write(
            "model_comparison",
            candidates.comparison().withColumn(
                "is_chosen", col("model") == selected_model
            ),
        )
        release.write("projections", output_df.drop("performance_implied_value"))
        release.write("deal_boards", lambda: deals.build_leaderboards(projected_df))
    return release.read("projections")


def player_model_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the model inputs: fourteen features, log market value and a deterministic 80/20 train/test split."""
    feature_exprs = (f"double({name}) AS {name}" for name in models.FEATURES)
    return _load_model_inputs(spark, source).selectExpr(
        "player_id", *feature_exprs, models.TARGET, "is_test"
    )


def linear_value_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the linear regression coefficients for log market value. They are null if the fit is not unique."""
    return models.build_coefficient_table(
        spark, models.train_linear(_load_model_inputs(spark, source))
    )


def squad_value_projection(
    spark: SparkSession, source: Source, team: str | None = None
) -> DataFrame:
    """Project next year's values with the linear model and rank each squad, or only ``team``, by value gap."""
    inputs_df = checkpoint(_load_model_inputs(spark, source))
    filtered_df = inputs_df if team is None else inputs_df.filter(col("team") == team)
    predictions_df = filtered_df.withColumn(
        "predicted_log", models.train_linear(inputs_df).prediction()
    )
    return deals.squad_rankings(deals.add_value_projections(predictions_df))


def forest_holdout_predictions(
    spark: SparkSession, source: Source, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Return random forest predictions and actual values for the players in the holdout set."""
    return (
        models.predictions(_load_model_inputs(spark, source), "forest", forest)
        .filter("is_test")
        .selectExpr("player_id", "market_value_eur AS actual_eur", "predicted_log")
        .withColumn("predicted_eur", expm1("predicted_log"))
    )


def value_model_comparison(
    spark: SparkSession, source: Source, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Compare the linear model and random forest on the same holdout set: errors in euros, log-scale R-squared."""
    return models.CandidateModels.fit(
        _load_model_inputs(spark, source), forest
    ).comparison()


def forest_feature_importance(
    spark: SparkSession, source: Source, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Return the random forest's most important features."""
    return models.build_importance_table(
        spark,
        models.train_forest(checkpoint(_load_model_inputs(spark, source)), forest),
    )


def deal_boards(
    spark: SparkSession,
    source: Source,
    forest: ForestSettings = FOREST_SETTINGS,
    model: str = "forest",
) -> DataFrame:
    """Return the most underpriced and overpriced players by projected value gap, and each team's best deal."""
    return deals.build_leaderboards(
        checkpoint(
            deals.add_value_projections(
                models.predictions(_load_model_inputs(spark, source), model, forest)
            )
        )
    )


def value_scatter_sample(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    forest: ForestSettings = FOREST_SETTINGS,
    model: str = "forest",
) -> DataFrame:
    """Publish current and projected values for 400 sampled players, one series per position, and return the points."""
    projected_df = deals.add_value_projections(
        models.predictions(_load_model_inputs(spark, source), model, forest)
    )
    with publish(spark, output, "json") as release:
        release.write(
            "scatter",
            deals.build_scatter_series(deals.sample_scatter_points(projected_df)),
        )
    return (
        release.read("scatter")
        .selectExpr("position", "axis_max", "inline(points)")
        .select(
            "player_id",
            "position",
            "point_no",
            "market_value_eur",
            "projected_value",
            "axis_max",
        )
    )
