"""Hourly crowd load, wait times and incidents per gate, aggregated from two feeds. Exact duplicates count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.execution import checkpoint
from cohortlens.functions.periods import utc_hour_start
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import summarise, totals
from cohortlens.streaming.runner import start_query
from cohortlens.streaming.sightings import BALANCE_COLUMN, IS_NEW, with_running_counts
from cohortlens.streaming.tables import StreamTable

GATE_HOUR_KEY = ["gate_id", "hour_start"]


def _records(entries: DataFrame, incidents: DataFrame) -> DataFrame:
    """Union both feeds, drop records with a null gate or timestamp, and add running counts for deduplication.

    Unlike a join, a union needs no matching hour in the other feed, so neither feed waits for the other.
    """
    metric_exprs = ("fans_entered AS fans", "avg_wait_time_minutes AS max_wait_minutes")
    records = union_all(
        [
            entries.selectExpr(
                "entry_id",
                "gate_id",
                "counted_at AS instant",
                "1L AS readings",
                *metric_exprs,
            ),
            incidents.selectExpr(
                "incident_id", "gate_id", "occurred_at AS instant", "1L AS incidents"
            ),
        ]
    )
    return with_running_counts(
        records.dropna(subset=["gate_id", "instant"]), records.columns
    )


def _compute_increments(batch_df: DataFrame, gates: DataFrame) -> DataFrame:
    """Deduplicate the batch, inner join it to the gate dimension, and assign each new record to its UTC hour."""
    # Checkpoint so that the batch is consumed and its state committed even if Spark skips the join on empty gates.
    new_records = checkpoint(
        summarise(
            batch_df, batch_df.drop(BALANCE_COLUMN).columns, {"is_new": IS_NEW}
        ).filter("is_new")
    )
    enriched = new_records.join(
        gates.select("gate_id", "gate_name", "max_capacity_per_hour"), "gate_id"
    )
    return enriched.withColumn("hour_start", utc_hour_start("instant"))


def _aggregate_hourly_load(rows: DataFrame) -> DataFrame:
    max_aggs = {
        name: f"max({name})"
        for name in ("max_wait_minutes", "gate_name", "max_capacity_per_hour")
    }
    return summarise(
        rows, GATE_HOUR_KEY, totals(rows, ["readings", "fans", "incidents"]) | max_aggs
    )


def _get_hourly_table(spark: SparkSession, store: str) -> StreamTable:
    return StreamTable(spark, f"{store}/hourly", _aggregate_hourly_load)


def read_current_load(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per gate and hour that has records, as of the last completed batch."""
    utilisation_expr = "try_divide(fans, max_capacity_per_hour) AS utilisation"
    hourly_load = _get_hourly_table(spark, store).read()
    return hourly_load.selectExpr(
        *GATE_HOUR_KEY,
        "gate_name",
        "readings",
        "fans",
        "max_wait_minutes",
        utilisation_expr,
        "incidents",
    )


def start(
    entries: DataFrame,
    incidents: DataFrame,
    gates: DataFrame,
    store: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that updates the table behind :func:`read_current_load`. ``gates`` is the static gate dimension."""
    table = _get_hourly_table(entries.sparkSession, store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_compute_increments(batch_df, gates), batch_id)

    return start_query(_records(entries, incidents), write_batch, store, interval)
