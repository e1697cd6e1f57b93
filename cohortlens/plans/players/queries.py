"""Entry points for the player analyses of ``appearances``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import checkpoint
from cohortlens.operators.distribution import histogram, skewness
from cohortlens.operators.percentiles import approx_cohort_percentiles
from cohortlens.plans.appearances.columns import (
    IDENTITY_COLUMNS,
    LABEL_COLUMNS,
    AVERAGED_COLUMNS,
    SUMMED_COLUMNS,
)
from cohortlens.plans.players import market, scores, weighting
from cohortlens.plans.players.rollup import PER_90, build_player_table
from cohortlens.plans.players.scores import WEIGHTS, Weights
from cohortlens.sources.release import publish
from cohortlens.sources.tables import Source, load_table, read_table

HISTOGRAM_BINS = 40

_SCALE_COLUMN_RENAMES = {"column_name": "scale", "value_count": "players"}


def _load_scorable_players(
    spark: SparkSession, source: Source, *extra_columns: str
) -> DataFrame:
    columns = [*scores.SCORING_COLUMNS, *extra_columns]
    labels = [name for name in LABEL_COLUMNS if name in columns]
    return checkpoint(
        scores.scorable_players(
            load_table(spark, source, "appearances"), labels
        ).select(*columns)
    )


def player_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per player: first non-null identity values, distinct match count, totals and mean ratings."""
    players = build_player_table(load_table(spark, source, "appearances"))
    return players.select(
        "player_id",
        *IDENTITY_COLUMNS,
        "matches_played",
        *SUMMED_COLUMNS,
        *AVERAGED_COLUMNS,
    )


def player_per90_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sixteen rates per 90 minutes, so that playing time does not bias comparisons."""
    players = build_player_table(load_table(spark, source, "appearances"), steady=[])
    return players.select("player_id", "minutes_played", *PER_90)


def position_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's exact percentile within their position for seventeen metrics."""
    return scores.metric_percentiles(_load_scorable_players(spark, source))


def player_value_scores(
    spark: SparkSession, source: Source, weights: Weights = WEIGHTS
) -> DataFrame:
    """Compute each player's category scores and position-weighted value score."""
    return scores.value_scores(_load_scorable_players(spark, source), weights=weights)


def approx_value_scores(
    spark: SparkSession, source: Source, weights: Weights = WEIGHTS
) -> DataFrame:
    """Approximate the value scores to within half a point, using quantile sketches instead of sorts."""
    estimates = scores.value_scores(
        _load_scorable_players(spark, source), approx_cohort_percentiles, weights
    )
    return estimates.select("player_id", "position", "value_score")


def value_score_leaderboards(
    spark: SparkSession, source: Source, weights: Weights = WEIGHTS
) -> DataFrame:
    """Return the top fifteen players overall, the top eight per position, and the top player per team."""
    scored = scores.with_scores(
        _load_scorable_players(spark, source, "player_name", "team"), weights
    )
    return scores.leaderboards(checkpoint(scored.select(*scores.BOARD_COLUMNS)))


def score_weight_validation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    weight_sets: Mapping[str, Weights] = weighting.WEIGHT_SETS,
    ratings: DataFrame | str | None = None,
) -> DataFrame:
    """Publish scores for each weight set and return its rank agreement with a reference rating and the standard set.

    ``ratings`` is a DataFrame or Parquet path with ``player_id`` and ``rating`` columns. It defaults to the provider's
    tournament rating.
    """
    players = _load_scorable_players(spark, source, "tournament_rating")
    if ratings is None:
        ratings = players.selectExpr("player_id", "tournament_rating AS rating")
    else:
        ratings = weighting.mean_rating_per_player(
            spark.read.parquet(ratings) if isinstance(ratings, str) else ratings
        )
    with publish(spark, output) as release:
        scored = release.store(
            "scores", weighting.scores_by_set(scores.score_terms(players), weight_sets)
        )
        return release.store(
            "agreement", weighting.agreement(scored, ratings, list(weight_sets))
        )


def score_rating_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute correlations between the value score and the provider's ratings."""
    return market.rating_agreement(
        scores.with_scores(
            _load_scorable_players(spark, source, "player_rating", "performance_score")
        )
    )


def market_value_histogram(
    spark: SparkSession, source: Source, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count players per market value bin, on the raw and log scales."""
    values = checkpoint(market.market_values(read_table(spark, source, "appearances")))
    return histogram(values, values.columns, bins).withColumnsRenamed(
        _SCALE_COLUMN_RENAMES
    )


def market_value_skewness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the skewness of market values, on the raw and log scales."""
    values = market.market_values(read_table(spark, source, "appearances"))
    return skewness(values, values.columns).withColumnsRenamed(_SCALE_COLUMN_RENAMES)


def value_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Rank twenty-four metrics by their correlation with log market value, overall and by position."""
    return market.value_correlations(
        build_player_table(load_table(spark, source, "appearances"), ["position"])
    )
