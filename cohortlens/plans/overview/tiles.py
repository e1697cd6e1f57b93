"""KPI tiles for the overview dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by

from cohortlens.functions.aggregates import stable_mean, total
from cohortlens.operators.reshape import attach_totals
from cohortlens.operators.rollup import summarise


def headline_tiles(players: DataFrame, finals: DataFrame) -> DataFrame:
    """Return exactly one row of KPIs from the player transfer summary and the cleaned finals of all competitions."""
    transfer_summary = summarise(
        players,
        [],
        {
            "players": "count(*)",
            "avg_market_value_m": stable_mean("market_value_m"),
            "max_market_value_m": "max(market_value_m)",
            "top_player": "min_by(player_name, nvl2(market_value_m, struct(-market_value_m, player_id), NULL))",
            "total_goals": total("total_goals"),
        },
    )
    yearly_measures = {
        "games": "count(*)",
        "cost_k": "avg(ad_cost) / 1e3",
        "viewers_m": "max(viewers_m)",
    }
    yearly_summary = summarise(finals, ["year"], yearly_measures)
    ad_measures = {
        "games": expr(total("games")),
        "first_year": F.min("year"),
        "last_year": F.max("year"),
        "first_cost_k": min_by("cost_k", "year"),
        "last_cost_k": max_by("cost_k", "year"),
        "peak_viewers_m": F.max("viewers_m"),
    }
    return attach_totals(transfer_summary, ad_measures, over=yearly_summary)
