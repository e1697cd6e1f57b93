"""Running totals and scoring rate per player. Late, duplicate and corrected rows are all counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.reshape import nullify_non_finite
from cohortlens.operators.rollup import summarise, totals
from cohortlens.operators.scoring import with_exposure_rates
from cohortlens.streaming.runner import start_query
from cohortlens.streaming.sightings import IS_NEW, with_running_counts
from cohortlens.streaming.tables import StreamTable

_STAT_COLUMNS = ("goals", "assists", "minutes_played")
_SUM_COLUMNS = ("match_rows", *_STAT_COLUMNS, "rating_sum", "ratings")
_APPEARANCE_KEY = ["player_id", "match_id"]


def _compute_increments(appearances: DataFrame) -> DataFrame:
    """Compute each incoming row's contribution to its player's totals."""
    rows = nullify_non_finite(appearances).filter("player_id IS NOT NULL")
    return rows.selectExpr(
        *_APPEARANCE_KEY,
        "1L AS match_rows",
        *_STAT_COLUMNS,
        "player_rating AS rating_sum",
        "bigint(player_rating IS NOT NULL) AS ratings",
        "received_at AS last_received_at",
    )


def _aggregate_totals(
    rows: DataFrame,
    keys: Sequence[str] = ("player_id",),
    matches: str = "sum(matches_played)",
) -> DataFrame:
    extra_aggs = {
        "matches_played": matches,
        "last_received_at": "max(last_received_at)",
    }
    return summarise(rows, keys, totals(rows, _SUM_COLUMNS) | extra_aggs)


def _get_totals_table(spark: SparkSession, store: str) -> StreamTable:
    return StreamTable(spark, f"{store}/totals", _aggregate_totals)


def read_current_totals(spark: SparkSession, store: str) -> DataFrame:
    """Read the stored totals as of the last completed batch."""
    totals_with_rates = with_exposure_rates(
        _get_totals_table(spark, store).read(),
        {"goals_p90": "goals"},
        "minutes_played",
        per=90,
    )
    return totals_with_rates.selectExpr(
        "player_id",
        "match_rows",
        "matches_played",
        *_STAT_COLUMNS,
        "goals_p90",
        "try_divide(rating_sum, ratings) AS avg_rating",
        "last_received_at",
    )


def start(
    appearances: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that updates the table behind :func:`read_current_totals`.

    A set of matches per player would grow without bound in one state row. Instead, the state holds a row count per
    player and match, and ``matches_played`` is incremented in the batch where that key first appears.
    """
    table = _get_totals_table(appearances.sparkSession, store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            _aggregate_totals(
                batch_df, _APPEARANCE_KEY, f"bigint(match_id IS NOT NULL AND {IS_NEW})"
            ),
            batch_id,
        )

    return start_query(
        with_running_counts(_compute_increments(appearances), _APPEARANCE_KEY),
        write_batch,
        store,
        interval,
    )
