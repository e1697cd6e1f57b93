"""Entry points for the team analyses of ``appearances``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import checkpoint
from cohortlens.operators.profiling import profile_columns
from cohortlens.operators.reshape import nullify_non_finite
from cohortlens.plans.appearances.checks import numeric_summary
from cohortlens.plans.players.rollup import build_player_table
from cohortlens.plans.teams import profile, screening, squads
from cohortlens.plans.teams.contest import FEATURES, STABILITY_SEEDS, ModelComparison
from cohortlens.sources.release import publish
from cohortlens.sources.tables import (
    Source,
    load_table,
    publish_input_problems,
    read_table,
)


def _load_squads(spark: SparkSession, source: Source) -> DataFrame:
    return squads.aggregate_squads(
        build_player_table(load_table(spark, source, "appearances"), ["team"])
    )


def _totals(spark: SparkSession, source: Source) -> DataFrame:
    return profile.team_totals(load_table(spark, source, "appearances"))


def _load_model_inputs(spark: SparkSession, source: Source) -> DataFrame:
    return checkpoint(
        team_appearance_means(spark, source).select("team", *FEATURES, screening.TARGET)
    )


def team_exploration_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish team profiles with their correlations and pairwise trends. Return the profiles."""
    raw = read_table(spark, source, "appearances")
    appearances = nullify_non_finite(raw)
    with publish(spark, output) as release:
        publish_input_problems(release, source, "appearances")
        release.write("missing_values", lambda: profile_columns(raw))
        release.write("numeric_summary", lambda: numeric_summary(appearances))
        teams = release.store("team_profiles", profile.team_profiles(appearances))
        release.write("correlation_matrix", lambda: profile.compute_correlations(teams))
        release.write("pairwise_trends", lambda: profile.pairwise_trends(teams))
    return teams


def team_value_regression_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Screen team features and compare the attacking and possession models. Return their test-set metrics."""
    appearances = load_table(spark, source, "appearances")
    with publish(spark, output) as release:
        publish_input_problems(release, source, "appearances")
        release.write(
            "exposure_confound", lambda: screening.exposure_confound(appearances)
        )
        teams = release.store("team_means", screening.team_means(appearances))
        release.write("feature_screening", lambda: screening.rank_features(teams))
        release.write(
            "redundant_pairs",
            lambda: screening.find_redundant_features(
                teams, screening.leading_features(teams)
            ),
        )
        release.write(
            "inflation_factors", lambda: screening.build_vif_report(teams, FEATURES)
        )
        comparison = ModelComparison.run(teams)
        release.write("coefficients", comparison.coefficients)
        release.write("residuals", comparison.residuals)
        release.write("metrics", comparison.metrics)
    return release.read("metrics").drop("seed")


def team_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate players by their first recorded team and rank the teams by squad value."""
    return squads.rank_by_value(_load_squads(spark, source))


def team_radar(spark: SparkSession, source: Source) -> DataFrame:
    """Return five measures for the five most valuable squads, min-max scaled to 0-100 across all teams."""
    return squads.compute_radar_scores(
        checkpoint(
            _load_squads(spark, source).select("team", *squads.COMPARISON_MEASURES)
        )
    )


def team_vs_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each team with the tournament average, as raw values and as a percentage of the average."""
    return squads.against_average(
        checkpoint(_load_squads(spark, source).select(*squads.COMPARISON_COLUMNS))
    )


def team_head_to_head(
    spark: SparkSession,
    source: Source,
    team: str | None = None,
    rival: str | None = None,
) -> DataFrame:
    """Compare a team with a rival or the tournament average, using a common scale for all five measures."""
    return squads.compare_head_to_head(
        checkpoint(_load_squads(spark, source).select(*squads.COMPARISON_COLUMNS)),
        team,
        rival,
    )


def team_correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation matrix of all 32 team totals and averages."""
    return profile.compute_correlations(_totals(spark, source))


def team_pairwise_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear trend for each ordered pair of the eleven selected team measures."""
    return profile.pairwise_trends(_totals(spark, source))


def team_stat_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each of the eleven selected team measures."""
    return profile.compute_histograms(
        checkpoint(_totals(spark, source).select(*profile.SELECTED_MEASURES))
    )


def team_stat_density(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a kernel density estimate for each of the eleven selected team measures."""
    return profile.estimate_densities(
        checkpoint(_totals(spark, source).select(*profile.SELECTED_MEASURES))
    )


def team_trend_bootstrap_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute trend lines with 95% bootstrap confidence bands for six pairs of team measures."""
    return profile.compute_confidence_bands(
        checkpoint(_totals(spark, source).select("team", *profile.SELECTED_MEASURES))
    )


def team_appearance_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's per-appearance means, the input to feature screening and the models."""
    return screening.team_means(load_table(spark, source, "appearances"))


def team_exposure_confound(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how strongly playing time confounds team totals compared with per-appearance means."""
    return screening.exposure_confound(load_table(spark, source, "appearances"))


def team_feature_screening(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the 32 team features by absolute correlation with mean market value."""
    return screening.rank_features(team_appearance_means(spark, source))


def team_redundant_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs among the top 13 features whose absolute correlation exceeds 0.85."""
    teams = checkpoint(team_appearance_means(spark, source))
    return screening.find_redundant_features(teams, screening.leading_features(teams))


def team_feature_vif(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each of the eleven features used by the two models."""
    return screening.build_vif_report(team_appearance_means(spark, source), FEATURES)


def team_vif_elimination(spark: SparkSession, source: Source) -> DataFrame:
    """Run backward elimination on the top 13 features until no VIF exceeds 10."""
    teams = checkpoint(team_appearance_means(spark, source))
    return screening.build_vif_elimination_report(
        teams, screening.leading_features(teams)
    )


def team_model_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unstandardised coefficients of the attacking and possession models."""
    return (
        ModelComparison.run(team_appearance_means(spark, source))
        .coefficients()
        .drop("seed")
    )


def team_model_residuals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each model's residual on mean market value for every team in the test set."""
    return (
        ModelComparison.run(_load_model_inputs(spark, source)).residuals().drop("seed")
    )


def team_model_seed_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the two models over five train/test splits to check whether their ranking is stable."""
    return ModelComparison.run(
        _load_model_inputs(spark, source), STABILITY_SEEDS
    ).standings()
