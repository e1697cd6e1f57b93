"""Project next year's market values from model predictions and identify under- and overvalued players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expm1

from cohortlens.functions.numeric import Band, band_factor
from cohortlens.functions.text import compact_currency
from cohortlens.operators.ranking import (
    first_per_group,
    number_rows,
    sample_rows,
    top_k,
)
from cohortlens.operators.reshape import union_all, union_tagged
from cohortlens.operators.rollup import summarise
from cohortlens.operators.scoring import with_value_gap

# Year-over-year value multipliers by age. These are heuristic: age effects cannot be learned from a single season.
AGE_BANDS = (
    Band(21, 1.12),
    Band(24, 1.06),
    Band(29, 1.00, inclusive=True),
    Band(32, 0.90, inclusive=True),
)
OLDEST_FACTOR = 0.78

TOP_UNDERVALUED = 15
TOP_OVERVALUED = 10
SCATTER_POINTS = 400
SCATTER_SEED = 42

DETAIL_COLUMNS = (
    "player_id",
    "player_name",
    "team",
    "position",
    "age",
    "market_value_eur",
)
PROJECTION_COLUMNS = (
    "performance_implied_value",
    "age_adjustment_factor",
    "projected_value",
    "value_gap_eur",
    "value_gap_pct",
)


def add_value_projections(predictions: DataFrame) -> DataFrame:
    """Add the value implied by ``predicted_log``, its next-year projection and the gap to current market value."""
    projections = predictions.withColumns(
        {
            "performance_implied_value": expm1("predicted_log"),
            "age_adjustment_factor": band_factor(col("age"), AGE_BANDS, OLDEST_FACTOR),
        }
    ).selectExpr(
        "*", "performance_implied_value * age_adjustment_factor AS projected_value"
    )
    return with_value_gap(
        projections,
        "projected_value",
        "market_value_eur",
        "value_gap_eur",
        "value_gap_pct",
    )


def squad_rankings(projections: DataFrame) -> DataFrame:
    """Rank players within each team by descending ``value_gap_pct``. ``squad_place`` is null if ``team`` is null."""
    players = projections.select(*DETAIL_COLUMNS, *PROJECTION_COLUMNS).drop(
        "age_adjustment_factor"
    )
    order = [desc("value_gap_pct"), "player_id"]
    ranked = number_rows(
        players.filter("team IS NOT NULL"), order, by=["team"], name="squad_place"
    )
    return union_all([ranked, players.filter("team IS NULL")])


def build_leaderboards(projections: DataFrame) -> DataFrame:
    """Build the 'best_deals', 'most_overvalued' and 'team_best' (best deal per team) rankings by ``value_gap_pct``."""
    players = projections.filter("value_gap_pct IS NOT NULL").select(
        *DETAIL_COLUMNS, "projected_value", "value_gap_pct"
    )
    gap_desc = [desc("value_gap_pct"), "player_id"]
    leaderboards = {
        "best_deals": top_k(players, gap_desc, TOP_UNDERVALUED),
        "most_overvalued": top_k(
            players, ["value_gap_pct", "player_id"], TOP_OVERVALUED
        ),
        "team_best": number_rows(
            first_per_group(players.filter("team IS NOT NULL"), ["team"], gap_desc),
            gap_desc,
        ),
    }
    label = compact_currency(col("market_value_eur"), "€", million_digits=1).alias(
        "market_value_label"
    )
    return union_tagged(leaderboards, "board").select(
        "board", "place", *DETAIL_COLUMNS, label, "projected_value", "value_gap_pct"
    )


def sample_scatter_points(
    projections: DataFrame, sample_size: int = SCATTER_POINTS
) -> DataFrame:
    """Draw a deterministic sample for the current vs. projected value plot. Window functions run on the sample only."""
    points = projections.select(
        "player_id", "position", "market_value_eur", "projected_value"
    )
    return sample_rows(points, "player_id", sample_size, SCATTER_SEED).selectExpr(
        "player_id",
        "position",
        "row_number() OVER (PARTITION BY position ORDER BY market_value_eur, player_id) AS point_no",
        "market_value_eur",
        "projected_value",
        "max(greatest(market_value_eur, projected_value)) OVER () AS axis_max",
    )


def build_scatter_series(sample: DataFrame) -> DataFrame:
    """Collect the sampled points into one sorted array per position."""
    points_expr = "sort_array(collect_list(struct(point_no, player_id, market_value_eur, projected_value)))"
    return summarise(
        sample, ["position"], {"axis_max": "max(axis_max)", "points": points_expr}
    )
