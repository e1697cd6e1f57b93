"""Maintain each league's current standings from a stream of API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import rank
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.reshape import union_tagged
from cohortlens.plans.service.documents import (
    STANDINGS_JSON_PATHS,
    flatten_standings_entries,
)
from cohortlens.plans.service.responses import (
    failures,
    get_latest_valid,
    newest_first,
    parse_valid_responses,
)
from cohortlens.streaming.runner import start_query
from cohortlens.streaming.tables import StreamTable

_SNAPSHOT_COLUMNS = ("response_id", "fetched_at")


def _keep_latest_snapshots(rows: DataFrame) -> DataFrame:
    """Return all rows of each league's latest snapshot. Spark drops older snapshots before the shuffle."""
    recency_rank = rank().over(Window.partitionBy("league").orderBy(*newest_first()))
    return rows.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _parse_snapshot_rows(responses: DataFrame) -> DataFrame:
    """Parse only the latest valid snapshot per league in a batch into standings entries.

    Each snapshot also gets a header row, so that an empty snapshot still replaces the previous one.
    """
    snapshots = get_latest_valid(responses)
    entries = flatten_standings_entries(
        parse_valid_responses(snapshots, STANDINGS_JSON_PATHS), _SNAPSHOT_COLUMNS
    )
    return union_tagged(
        {"entry": entries, "heading": snapshots.select("league", *_SNAPSHOT_COLUMNS)},
        "row_kind",
    )


def _get_standings_table(spark: SparkSession, store: str) -> StreamTable:
    return StreamTable(spark, f"{store}/standings", _keep_latest_snapshots)


def read_current_standings(spark: SparkSession, store: str) -> DataFrame:
    """Read the stored standings as of the last completed batch."""
    return (
        _get_standings_table(spark, store)
        .read()
        .filter("row_kind = 'entry'")
        .drop("row_kind")
    )


def get_failure_log(spark: SparkSession, store: str) -> StreamTable:
    """Return the table of failed or malformed standings responses."""
    return StreamTable(spark, f"{store}/failures")


def start(
    responses: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that updates the tables behind :func:`read_current_standings` and :func:`get_failure_log`.

    The stored standings table is the only state.
    """
    spark = responses.sparkSession

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_failure_log(spark, store).add(
            failures(batch_df, STANDINGS_JSON_PATHS), batch_id
        )
        _get_standings_table(spark, store).add(_parse_snapshot_rows(batch_df), batch_id)

    return start_query(
        responses.filter("endpoint = 'standings'"), upsert_batch, store, interval
    )
