"""Parse the raw broadcast history of finals into typed columns and build reports from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from cohortlens.functions.aggregates import first_by, rounded_mean
from cohortlens.functions.numeric import percent_of
from cohortlens.functions.text import parse_grouped_int, year_from_text
from cohortlens.operators.ranking import top_k_per_group
from cohortlens.operators.rollup import entity_rollup, summarise

# A final is flagged as notable above either threshold: ad cost in thousands, or viewers in millions.
NOTABLE_COST_K = 4000
NOTABLE_VIEWERS_M = 110
TOP_COST_COUNT = 10

# Maps each required numeric column to the raw string column it is parsed from.
_REQUIRED_COLUMNS = {
    "year": "game_date",
    "ad_cost": "cost_per_30s_ad",
    "viewers": "average_viewers",
}


def _parse_broadcasts(broadcasts: DataFrame, year_pivot: int = 0) -> DataFrame:
    return broadcasts.withColumns(
        {
            "year": year_from_text("game_date", year_pivot),
            "ad_cost": parse_grouped_int("cost_per_30s_ad"),
            "viewers": parse_grouped_int("average_viewers"),
        }
    )


def clean_finals(broadcasts: DataFrame, year_pivot: int = 0) -> DataFrame:
    """Return rows with a parseable year, cost and viewer count. Two-digit years >= ``year_pivot`` map to 19xx."""
    return (
        _parse_broadcasts(broadcasts, year_pivot)
        .dropna(subset=list(_REQUIRED_COLUMNS))
        .selectExpr(
            "row_id",
            "competition",
            "game",
            "year",
            "winning_team",
            "network",
            "ad_cost",
            "ad_cost / 1e3 AS ad_cost_k",
            "viewers / 1e6 AS viewers_m",
            "tv_rating",
            "attendance",
        )
        .selectExpr(
            "*",
            f"ad_cost_k > {NOTABLE_COST_K} OR viewers_m > {NOTABLE_VIEWERS_M} AS notable",
        )
    )


def rejected_finals(broadcasts: DataFrame) -> DataFrame:
    """Return the original rows rejected by :func:`clean_finals`, with all failures listed in ``reason``."""
    reasons_sql = ", ".join(
        f"IF({parsed_col} IS NULL, concat('{raw_col}: ', nvl2({raw_col}, 'unreadable', 'missing')), NULL)"
        for parsed_col, raw_col in _REQUIRED_COLUMNS.items()
    )
    annotated_df = _parse_broadcasts(broadcasts).selectExpr(
        *broadcasts.columns, f"concat_ws('; ', {reasons_sql}) AS reason"
    )
    return annotated_df.filter("reason != ''")


def key_facts(finals: DataFrame) -> DataFrame:
    """Compute summary statistics per competition, including price growth from its first final to its last."""
    summary_df = summarise(
        finals,
        ["competition"],
        {
            "games": "count(*)",
            "min_cost": "min(ad_cost)",
            "max_cost": "max(ad_cost)",
            "avg_cost": "avg(ad_cost)",
            "peak_viewers_m": "max(viewers_m)",
            "avg_viewers_m": "avg(viewers_m)",
            "first_year": "min(year)",
            "last_year": "max(year)",
            "first_cost": first_by("ad_cost", "year", "row_id"),
            "last_cost": first_by("ad_cost", "-year", "row_id"),
        },
    )
    return summary_df.withColumn(
        "growth_pct", percent_of(expr("last_cost - first_cost"), "first_cost")
    )


def top_finals_by_ad_cost(finals: DataFrame, k: int = TOP_COST_COUNT) -> DataFrame:
    """Return the top ``k`` finals by ad cost for each competition."""
    output_cols = [
        "row_id",
        "game",
        "year",
        "winning_team",
        "network",
        "ad_cost_k",
        "viewers_m",
    ]
    ranked_df = top_k_per_group(finals, ["competition"], [desc("ad_cost"), "row_id"], k)
    return ranked_df.selectExpr("competition", "int(place) AS place", *output_cols)


def network_costs(finals: DataFrame) -> DataFrame:
    """Count finals and average ad cost per network. Shared broadcasts (``A/B``) get separate rows and a null mean."""
    networks = entity_rollup(
        finals,
        "network",
        {"games": "count(*)", "mean_k": rounded_mean("ad_cost", 1, unit=1000)},
    )
    return networks.withColumn("is_shared", col("network").contains("/")).selectExpr(
        "network", "games", "is_shared", "IF(is_shared, NULL, mean_k) AS avg_ad_cost_k"
    )
