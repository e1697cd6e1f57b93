"""Validate the staging feeds against the mart's constraints and load the valid records."""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cohortlens.execution import run_concurrently
from cohortlens.functions.literals import nested_literal, quoted
from cohortlens.operators.constraints import (
    ValidationResult,
    check_constraints,
    check_foreign_keys,
)
from cohortlens.operators.reshape import union_tagged
from cohortlens.operators.rollup import summarise
from cohortlens.plans.operations.schema import TABLES, Staging, feed_key
from cohortlens.sources.release import ReleaseWriter, Release

Tables = Mapping[str, DataFrame]

QUARANTINE = "quarantine"
SUMMARY = "load_summary"


def constraint_report(staging: Staging) -> DataFrame:
    """Report key, null, length and precision violations by record and column."""
    feed_keys = nested_literal(
        {table: feed_key(table) for table in TABLES}, "map<string,string>"
    )
    column = when(col("rule") == "primary_key", feed_keys[col("table_name")]).otherwise(
        col("column_name")
    )
    violations = check_constraints(staging.feeds()).withColumn("column_name", column)
    return violations.withColumnRenamed("table_name", "mart_table")


def orphan_report(staging: Staging) -> DataFrame:
    """Report foreign keys with no matching row in the referenced dimension."""
    return check_foreign_keys(staging.feeds()).withColumnRenamed(
        "table_name", "mart_table"
    )


def load(staging: Tables, release: ReleaseWriter) -> Tables:
    """Write the twelve tables with sequential IDs, the rejected records and a load summary. Return the stored tables.

    Parent tables load before their children, so rejecting a gate cascades to its tiers and their sales.
    Independent tables load concurrently.
    """
    loaded: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}

    def load_table(table: str) -> None:
        validation = ValidationResult.of(staging[table], TABLES[table], loaded)
        loaded[table], rejected[table] = (
            release.store(table, validation.accepted()),
            validation.rejected(),
        )

    sorter = TopologicalSorter(
        {
            name: {key.parent for key in spec.foreign_keys}
            for name, spec in TABLES.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(release.spark, load_table, ready)
        sorter.done(*ready)

    quarantine = union_tagged(rejected, "mart_table").distinct()
    release.write(
        SUMMARY, lambda: load_summary(loaded, release.store(QUARANTINE, quarantine))
    )
    return loaded


def load_summary(loaded: Tables, quarantine: DataFrame) -> DataFrame:
    """Return each table's input, loaded and rejected row counts, and the sum of its stored computed column."""

    def summarise_table(table: str) -> DataFrame:
        computed_column = next(iter(TABLES[table].computed), "NULL")
        total_expr = f"CAST(sum({computed_column}) AS decimal(38,4))"
        return summarise(
            loaded[table], [], {"loaded_rows": "count(*)", "computed_total": total_expr}
        )

    return (
        union_tagged({table: summarise_table(table) for table in TABLES}, "mart_table")
        .join(
            summarise(quarantine, ["mart_table"], {"rejected_rows": "count(*)"}),
            "mart_table",
            "left",
        )
        .fillna(0, ["rejected_rows"])
        .selectExpr(
            "mart_table",
            "loaded_rows + rejected_rows AS offered_rows",
            "loaded_rows",
            "rejected_rows",
            "computed_total",
        )
    )


def register_views(release: Release, database: str) -> None:
    """Expose a published mart to SQL and BI tools as views, replacing those of any earlier release."""
    spark = release.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for table in TABLES:
        parquet_source = f"parquet.{quoted(release.path(table))}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{table} AS SELECT * FROM {parquet_source}"
        )
