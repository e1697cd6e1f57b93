"""Sensitivity analysis for the value score: compare player rankings under alternative weight sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cohortlens.execution import checkpoint
from cohortlens.functions.aggregates import stable_mean
from cohortlens.functions.literals import from_records
from cohortlens.operators.correlation import compute_pair_statistics
from cohortlens.operators.percentiles import cohort_percentiles
from cohortlens.operators.reshape import nullify_non_finite
from cohortlens.operators.rollup import entity_rollup, summarise
from cohortlens.plans.appearances.columns import POSITIONS
from cohortlens.plans.players.scores import WEIGHTS, Weights, weighted_score

WEIGHT_SETS = {
    "standard": WEIGHTS,
    "equal": {
        position: dict.fromkeys(terms, 1 / len(terms))
        for position, terms in WEIGHTS.items()
    },
}

# Round before ranking so that scores differing only by floating-point error tie.
RANK_DIGITS = 9

_GROUP_KEYS = ["weight_set", "position"]


def scores_by_set(terms: DataFrame, weight_sets: Mapping[str, Weights]) -> DataFrame:
    """Return each player's ``value_score`` for each ``weight_set``, along with the ``standard_score``."""
    if not weight_sets:
        raise ValueError("Give at least one set of weights.")
    scores = (
        struct(lit(name), weighted_score(weights))
        for name, weights in weight_sets.items()
    )
    return terms.select(
        inline(array(*scores)).alias("weight_set", "value_score"),
        "player_id",
        "position",
        weighted_score(WEIGHTS).alias("standard_score"),
    )


def mean_rating_per_player(ratings: DataFrame) -> DataFrame:
    """Return the mean ``rating`` per ``player_id``, ignoring non-finite values."""
    finite_ratings = nullify_non_finite(
        ratings.selectExpr("string(player_id) AS player_id", "double(rating) AS rating")
    )
    return entity_rollup(finite_ratings, "player_id", {"rating": stable_mean("rating")})


def agreement(
    scores: DataFrame, ratings: DataFrame, set_names: Sequence[str]
) -> DataFrame:
    """Compute the Spearman correlation of scores with ratings and with standard scores, per weight set and position.

    Only players with both a score and a rating are included. Ranking uses a distributed sort, so no single task has
    to hold all rows for a position.
    """
    rated_scores = scores.filter(col("position").isin(*POSITIONS)).join(
        ratings, "player_id"
    )
    rated_scores = checkpoint(rated_scores.dropna(subset=["value_score", "rating"]))
    metrics = {
        "score": "value_score",
        "rating": "rating",
        "paired_score": "nvl2(standard_score, value_score, NULL)",
        "standard": "standard_score",
    }
    rounded_exprs = (
        f"round({expr}, {RANK_DIGITS}) AS {name}" for name, expr in metrics.items()
    )
    values = rated_scores.selectExpr(
        "player_id", "struct(weight_set, position) AS cohort", *rounded_exprs
    )
    ranks = cohort_percentiles(values, "player_id", "cohort", list(metrics)).select(
        "cohort.*", *metrics
    )
    correlations = summarise(
        compute_pair_statistics(
            ranks, [("score", "rating"), ("paired_score", "standard")], _GROUP_KEYS
        ),
        _GROUP_KEYS,
        {
            f"{name}_agreement": f"max(correlation) FILTER (WHERE y_name = '{name}')"
            for name in ("rating", "standard")
        },
    )
    score_stats = summarise(
        rated_scores,
        _GROUP_KEYS,
        {"players": "count(*)", "mean_score": stable_mean("value_score")},
    )
    groups = from_records(
        scores.sparkSession,
        product(set_names, POSITIONS),
        "weight_set string, position string",
    )
    return (
        groups.join(score_stats, _GROUP_KEYS, "left")
        .join(correlations, _GROUP_KEYS, "left")
        .fillna(0, "players")
    )
