"""A value score from 0 to 100 that compares each player only with others in the same position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.aggregates import to_micros
from cohortlens.functions.literals import name_at, quoted
from cohortlens.functions.text import qualified_label
from cohortlens.operators.entities import MeasureSet, Rollup
from cohortlens.operators.percentiles import Ranker, cohort_percentiles, percentile_rank
from cohortlens.operators.ranking import (
    first_per_group,
    number_rows,
    top_k,
    top_k_per_group,
)
from cohortlens.operators.reshape import double_array_sql, union_tagged
from cohortlens.operators.rollup import Measures
from cohortlens.operators.scoring import (
    with_category_scores,
    cohort_weighted_score,
    invert_metric,
)
from cohortlens.plans.appearances.columns import LABEL_COLUMNS
from cohortlens.plans.players.rollup import build_player_table

# The metrics whose percentiles are averaged into each category score.
CATEGORIES = {
    "score_attacking": (
        "goals_p90",
        "assists_p90",
        "xg_p90",
        "xa_p90",
        "shots_on_target_p90",
    ),
    "score_creativity": ("key_passes_p90", "successful_dribbles_p90", "pass_accuracy"),
    "score_defensive": (
        "tackles_p90",
        "interceptions_p90",
        "clearances_p90",
        "blocks_p90",
        "recoveries_p90",
    ),
    "score_physical": ("distance_covered_km", "stamina_score"),
    "score_reliability": ("matches_played", "cards_p90_inverse"),
}
METRICS = tuple(chain(*CATEGORIES.values()))

# Maps each position to its term weights. A term is a category score, or the percentile of a metric or shot_stopping.
Weights = Mapping[str, Mapping[str, float]]

# Default weights per position. Outfield weights follow the order of CATEGORIES.
WEIGHTS = {
    "Defender": dict(zip(CATEGORIES, (0.10, 0.15, 0.45, 0.15, 0.15))),
    "Midfielder": dict(zip(CATEGORIES, (0.25, 0.25, 0.25, 0.10, 0.15))),
    "Forward": dict(zip(CATEGORIES, (0.45, 0.20, 0.05, 0.10, 0.20))),
    "Goalkeeper": {
        "shot_stopping": 0.55,
        "pass_accuracy": 0.20,
        "score_reliability": 0.25,
    },
}

BOARD_COLUMNS = ("player_id", "player_name", "team", "position", "value_score")
OVERALL_BOARD_SIZE = 15
POSITION_BOARD_SIZE = 8

# Metrics that are ranked by the keys from :func:`_exact_rank_keys`.
_EXACT_RANK_KEYS = (
    "xg_p90",
    "xa_p90",
    "pass_accuracy",
    "distance_covered_km",
    "stamina_score",
    "shot_stopping",
)
_RANK_KEYS = {
    **{
        metric: f"{metric}_key" if metric in _EXACT_RANK_KEYS else metric
        for metric in METRICS
    },
    "cards_p90_inverse": "-cards_p90",
    "shot_stopping": "IF(position = 'Goalkeeper', shot_stopping_key, NULL)",
}

RANK_KEY_COLUMNS = tuple(f"{metric}_key" for metric in _EXACT_RANK_KEYS)
SCORING_COLUMNS = (
    "player_id",
    "position",
    *(name.removesuffix("_inverse") for name in METRICS),
    *RANK_KEY_COLUMNS,
)


def _exact_rank_keys(players: Rollup) -> Measures:
    """Build keys that sort like the metrics, each a single ratio of integers with inputs fixed at six decimal places.

    Mathematically equal values then produce the same double, so floating-point error cannot break ties.
    """
    minutes = players.sum(quoted("minutes_played"))
    save_pct_count = players.count(quoted("save_percentage"))
    weighted_saves = (
        f"{players.sum(quoted('saves'))} * {players.sum(to_micros('save_percentage'))}"
    )
    return {
        "xg_p90_key": f"coalesce(try_divide({players.sum(to_micros('expected_goals_xg'))}, {minutes}), 0)",
        "xa_p90_key": f"coalesce(try_divide({players.sum(to_micros('expected_assists_xa'))}, {minutes}), 0)",
        "pass_accuracy_key": players.mean(to_micros("pass_accuracy")),
        "distance_covered_km_key": players.mean(to_micros("distance_covered_km")),
        "stamina_score_key": players.mean(to_micros("stamina_score")),
        # Saves per minute times the mean save percentage.
        "shot_stopping_key": f"IF({save_pct_count} = 0, NULL, coalesce(try_divide({weighted_saves}, double({minutes}) * {save_pct_count}), 0))",
    }


def scorable_players(
    appearances: DataFrame,
    steady: Sequence[str] = LABEL_COLUMNS,
    extra: Sequence[MeasureSet] = (),
) -> DataFrame:
    """Build the player table with rank keys. Scoring reads ``SCORING_COLUMNS`` twice, so checkpoint those columns."""
    return build_player_table(appearances, steady, [_exact_rank_keys, *extra])


def metric_percentiles(players: DataFrame) -> DataFrame:
    """Return one row per player and metric, with its value and its percentile within the position."""
    metrics = invert_metric(players, "cards_p90", "cards_p90_inverse").selectExpr(
        "player_id",
        "position",
        f"{double_array_sql(METRICS)} AS metric_values",
        f"posexplode(array({', '.join(_RANK_KEYS[metric] for metric in METRICS)})) AS (slot, rank_key)",
    )
    unpivoted = metrics.selectExpr(
        "player_id",
        "position",
        "slot",
        "rank_key",
        "metric_values[slot] AS metric_value",
    )
    return percentile_rank(unpivoted, ["position", "slot"], "rank_key").select(
        "player_id",
        name_at(METRICS, "slot").alias("metric"),
        "position",
        "metric_value",
        "percentile",
    )


def score_terms(players: DataFrame, ranker: Ranker = cohort_percentiles) -> DataFrame:
    """Compute all score terms: each player's percentiles within their position, and the five category scores."""
    keys = players.selectExpr(
        "player_id",
        "position",
        *(f"{sql} AS {name}" for name, sql in _RANK_KEYS.items()),
    )
    return with_category_scores(
        ranker(keys, "player_id", "position", list(_RANK_KEYS)), CATEGORIES
    )


def weighted_score(weights: Weights) -> Column:
    """Build the weighted score over :func:`score_terms`. It is null for an unweighted position or a missing term."""
    valid_terms = {*CATEGORIES, *_RANK_KEYS}
    if not weights or not all(
        terms and valid_terms >= set(terms) for terms in weights.values()
    ):
        raise ValueError(
            f"Weights map each position to some of the terms {', '.join(sorted(valid_terms))}."
        )
    return cohort_weighted_score("position", weights)


def value_scores(
    players: DataFrame, ranker: Ranker = cohort_percentiles, weights: Weights = WEIGHTS
) -> DataFrame:
    """Compute each player's five category scores and ``value_score``."""
    score = weighted_score(weights).alias("value_score")
    return score_terms(players, ranker).select(
        "player_id", "position", *CATEGORIES, score
    )


def with_scores(players: DataFrame, weights: Weights = WEIGHTS) -> DataFrame:
    """Join the scores to the player table and drop its rank keys."""
    return players.drop(*RANK_KEY_COLUMNS).join(
        value_scores(players, weights=weights).drop("position"), "player_id"
    )


def leaderboards(scored: DataFrame) -> DataFrame:
    """Rank the top players 'overall', per 'position' and per team ('team_best'). Checkpoint ``scored`` first."""
    eligible = scored.filter("value_score IS NOT NULL").select(*BOARD_COLUMNS)
    order = [F.round("value_score", 9).desc(), "player_id"]
    boards = {
        "overall": top_k(eligible, order, OVERALL_BOARD_SIZE),
        "position": top_k_per_group(eligible, ["position"], order, POSITION_BOARD_SIZE),
        "team_best": number_rows(
            first_per_group(eligible.filter("team IS NOT NULL"), ["team"], order), order
        ),
    }
    label = qualified_label("player_name", "team").alias("label")
    return union_tagged(boards, "board").select(
        "board",
        "player_id",
        "place",
        "player_name",
        "team",
        "position",
        label,
        "value_score",
    )
