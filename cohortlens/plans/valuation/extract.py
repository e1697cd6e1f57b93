"""Build the panel datasets for the valuation dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cohortlens.execution import checkpoint, run_concurrently
from cohortlens.operators.ranking import top_k
from cohortlens.operators.reshape import attach_totals, union_tagged
from cohortlens.operators.rollup import summarise
from cohortlens.plans.appearances.columns import POSITIONS
from cohortlens.plans.players import market, scores
from cohortlens.plans.teams import squads
from cohortlens.plans.valuation import deals, models
from cohortlens.plans.valuation.study import ValuationAnalysis
from cohortlens.sources.release import Release

PLAYERS_PER_POSITION = 6

# Maps each ranked panel to its (identifier column, primary metric column).
RANKED_LIST_COLUMNS = {
    "teams": ("team", "total_market_value_eur"),
    "radar_teams_top5": ("team", "total_market_value_eur"),
    "players_top10": ("player_id", "value_score"),
    "best_per_team_top10": ("player_id", "value_score"),
    "top_by_position": ("player_id", "value_score"),
    "correlation_with_value": ("metric", "correlation"),
    "model_comparison": ("model", "r2"),
    "feature_importance": ("feature", "importance"),
    "best_deals_top12": ("player_id", "value_gap_pct"),
    "most_overvalued_top10": ("player_id", "value_gap_pct"),
    "best_deal_per_team_top15": ("player_id", "value_gap_pct"),
}


def _get_top_entries(leaderboards: DataFrame, board_name: str, limit: int) -> DataFrame:
    return leaderboards.filter(f"board = '{board_name}' AND place <= {limit}").drop(
        "board"
    )


def _build_team_panels(study: ValuationAnalysis) -> dict[str, DataFrame]:
    teams = study.teams.selectExpr("value_place AS place", "*")
    axes_expr = "sort_array(collect_list(struct(metric, raw_value, scaled_value)))"
    return {
        "teams": teams,
        "tournament_avg": squads.with_tournament_average(study.teams)
        .filter("is_average")
        .drop("is_average"),
        "radar_teams_top5": teams.join(
            summarise(
                squads.compute_radar_scores(study.teams), ["team"], {"axes": axes_expr}
            ),
            "team",
        ),
    }


def _build_player_panels(study: ValuationAnalysis) -> dict[str, DataFrame]:
    leaderboards = scores.leaderboards(study.players)
    by_position = _get_top_entries(
        leaderboards, "position", PLAYERS_PER_POSITION
    ).withColumnRenamed("place", "position_place")
    return {
        "players_top10": _get_top_entries(leaderboards, "overall", 10),
        "best_per_team_top10": _get_top_entries(leaderboards, "team_best", 10),
        "top_by_position": top_k(
            by_position,
            ["position", "position_place"],
            PLAYERS_PER_POSITION * len(POSITIONS),
        ),
        "correlation_with_value": market.value_correlations(study.players).filter(
            col("cohort") == market.ALL_POSITIONS_LABEL
        ),
    }


def _build_model_panels(study: ValuationAnalysis) -> dict[str, DataFrame]:
    leaderboards = checkpoint(deals.build_leaderboards(study.projected))
    return {
        "model_comparison": top_k(study.rivals.comparison(), ["model"], 2),
        "feature_importance": models.build_importance_table(
            study.players.sparkSession, study.rivals.forest
        ),
        "best_deals_top12": _get_top_entries(leaderboards, "best_deals", 12),
        "most_overvalued_top10": _get_top_entries(leaderboards, "most_overvalued", 10),
        "best_deal_per_team_top15": _get_top_entries(leaderboards, "team_best", 15),
        "current_vs_projected_scatter": deals.build_scatter_series(
            deals.sample_scatter_points(study.projected)
        ),
    }


def build_panels(
    appearances: DataFrame, study: ValuationAnalysis
) -> dict[str, DataFrame]:
    """Return all panels keyed by name, with ranked panels sorted by ``place``."""
    meta = summarise(appearances, [], {"row_count": "count(*)"})
    meta = attach_totals(meta, {"player_count": count("*")}, over=study.players)
    meta = attach_totals(meta, {"team_count": count("*")}, over=study.teams)
    panel_groups = run_concurrently(
        appearances.sparkSession,
        lambda build: build(study),
        [_build_team_panels, _build_player_panels, _build_model_panels],
    )
    panels = {
        "meta": meta,
        **{name: panel for group in panel_groups for name, panel in group.items()},
    }
    return {
        name: panel.orderBy("place") if name in RANKED_LIST_COLUMNS else panel
        for name, panel in panels.items()
    }


def read_list_entries(release: Release) -> DataFrame:
    """Read the ranked panels from the published files and union them, with one row per entry."""
    entries = {
        panel: release.read(panel).selectExpr(
            "bigint(place) AS place",
            f"{id_col} AS subject",
            f"double({value_col}) AS value",
        )
        for panel, (id_col, value_col) in RANKED_LIST_COLUMNS.items()
    }
    return union_tagged(entries, "panel")
