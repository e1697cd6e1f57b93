"""Upsert resent and corrected appearances, keeping the latest row per player and match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.ranking import first_per_group
from cohortlens.operators.rollup import summarise
from cohortlens.streaming.runner import start_query
from cohortlens.streaming.tables import StreamTable

APPEARANCE_KEY = ["player_id", "match_id"]


def latest_versions(rows: DataFrame) -> DataFrame:
    """Return the most recently received row per key, with ``versions`` summed. Safe to reapply to its own output."""
    latest = first_per_group(
        rows.drop("versions"), APPEARANCE_KEY, [desc("received_at"), desc("row_id")]
    )
    return latest.join(
        summarise(rows, APPEARANCE_KEY, {"versions": "sum(versions)"}), APPEARANCE_KEY
    )


def get_current_table(spark: SparkSession, store: str) -> StreamTable:
    """Return the table holding the latest full row per player and match, and the number of ``versions`` received."""
    return StreamTable(spark, f"{store}/current", latest_versions)


def quarantine(spark: SparkSession, store: str) -> StreamTable:
    """Return the quarantine table for rows with a null player or match id."""
    return StreamTable(spark, f"{store}/quarantine")


def start(
    appearances: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that updates :func:`get_current_table` and :func:`quarantine`.

    The stored table is the only state.
    """
    spark = appearances.sparkSession

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine(spark, store).add(
            batch_df.filter("player_id IS NULL OR match_id IS NULL"), batch_id
        )
        get_current_table(spark, store).add(
            batch_df.dropna(subset=APPEARANCE_KEY).selectExpr("*", "1L AS versions"),
            batch_id,
        )

    return start_query(appearances, upsert_batch, store, interval)
