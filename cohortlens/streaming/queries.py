"""Entry points that read whole tables as streams and return the stored result.

Rerunning with the same ``output`` folder resumes from the last checkpoint. Each run ends by publishing its
result there as the ``result`` table of a new release, which any Parquet reader can consume directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import new_scratch_path
from cohortlens.plans.operations.schema import Staging
from cohortlens.sources.release import publish
from cohortlens.sources.tables import Source
from cohortlens.streaming import (
    appearance_versions,
    gate_load,
    player_totals,
    standings,
)
from cohortlens.streaming.runner import read_table_stream


def _publish_result(result: DataFrame, store: str) -> DataFrame:
    with publish(result.sparkSession, store) as release:
        return release.store("result", result)


def stream_player_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally compute each player's running totals and scoring rate from incoming match rows."""
    store = output or new_scratch_path(spark, "player-totals")
    player_totals.start(
        read_table_stream(spark, source, "appearances", store), store
    ).awaitTermination()
    return _publish_result(player_totals.read_current_totals(spark, store), store)


def stream_appearance_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected match rows, keeping the latest row per player and match."""
    store = output or new_scratch_path(spark, "appearance-versions")
    appearance_versions.start(
        read_table_stream(spark, source, "appearances", store), store
    ).awaitTermination()
    output_columns = [
        "row_id",
        "received_at",
        "team",
        "goals",
        "assists",
        "minutes_played",
        "versions",
    ]
    current = _publish_result(
        appearance_versions.get_current_table(spark, store).read(), store
    )
    return current.select(*appearance_versions.APPEARANCE_KEY, *output_columns)


def stream_gate_hourly_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Aggregate hourly crowd load, wait times and incidents per gate from the turnstile and security feeds."""
    store = output or new_scratch_path(spark, "gate-load")
    entries, incidents = (
        read_table_stream(spark, source, feed, store)
        for feed in ("gate_entries", "security_incidents")
    )
    gate_load.start(
        entries, incidents, Staging(spark, source)["dim_gate"], store
    ).awaitTermination()
    return _publish_result(gate_load.read_current_load(spark, store), store)


def stream_standings_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert each league's latest standings from API responses, ignoring failed and stale responses."""
    store = output or new_scratch_path(spark, "standings")
    standings.start(
        read_table_stream(spark, source, "api_responses", store), store
    ).awaitTermination()
    return _publish_result(standings.read_current_standings(spark, store), store)
