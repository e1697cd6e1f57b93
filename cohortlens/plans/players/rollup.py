"""Aggregate match appearances to one row per player."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.entities import MeasureSet, Rollup
from cohortlens.operators.rollup import means, totals
from cohortlens.operators.scoring import with_exposure_rates
from cohortlens.plans.appearances.columns import (
    IDENTITY_COLUMNS,
    LABEL_COLUMNS,
    AVERAGED_COLUMNS,
    SUMMED_COLUMNS,
)

# Maps each rate to its numerator expression. A red card counts as two yellow cards.
PER_90 = {
    "goals_p90": "goals",
    "assists_p90": "assists",
    "xg_p90": "expected_goals_xg",
    "xa_p90": "expected_assists_xa",
    "shots_p90": "shots",
    "shots_on_target_p90": "shots_on_target",
    "key_passes_p90": "key_passes",
    "successful_dribbles_p90": "successful_dribbles",
    "tackles_p90": "tackles",
    "interceptions_p90": "interceptions",
    "clearances_p90": "clearances",
    "blocks_p90": "blocks",
    "recoveries_p90": "recoveries",
    "saves_p90": "saves",
    "fouls_committed_p90": "fouls_committed",
    "cards_p90": "yellow_cards + 2 * red_cards",
}


def build_player_table(
    appearances: DataFrame,
    steady: Sequence[str] = LABEL_COLUMNS,
    extra: Sequence[MeasureSet] = (),
) -> DataFrame:
    """Aggregate per player: first non-null identity values, totals, mean ratings, distinct matches and per-90 rates.

    Rates divide totals by total minutes, so short substitute appearances have little weight. Label columns, such as
    name and team, are included only if listed in ``steady``, which is passed to :class:`Rollup`. Spark prunes any
    other columns that are not selected from the result. ``extra`` adds measures to the same two scans.
    """
    rollup = Rollup(appearances, "player_id", "row_id", steady)
    measures = rollup.firsts(
        name for name in IDENTITY_COLUMNS if name in steady or name not in LABEL_COLUMNS
    )
    measures |= totals(appearances, SUMMED_COLUMNS, over=rollup) | means(
        appearances, AVERAGED_COLUMNS, over=rollup
    )
    measures["matches_played"] = rollup.count_distinct("match_id")
    for measure_set in extra:
        measures |= measure_set(rollup)
    return with_exposure_rates(rollup.table(measures), PER_90, "minutes_played", per=90)
