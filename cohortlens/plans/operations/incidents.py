"""Incrementally load security incidents into a table with an identity column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlens.execution import new_scratch_path
from cohortlens.functions.periods import utc_quarter_number
from cohortlens.sources.identity import IdentityTable


def append_by_quarter(incidents: DataFrame, path: str) -> DataFrame:
    """Append one batch per UTC quarter, oldest first, then one for null timestamps. Return the target table.

    New incidents are identified and partitioned by quarter once, so that each batch reads only its own partition.
    Only the distinct quarters, whose number is bounded by the date range, are collected to the driver.
    """
    spark = incidents.sparkSession
    target = IdentityTable(spark, path, incidents.schema, key="incident_id")
    new_incidents = target.unseen(incidents).withColumn(
        "quarter", utc_quarter_number("occurred_at")
    )
    scratch_path = new_scratch_path(spark, "quarters")
    new_incidents.write.parquet(scratch_path, partitionBy="quarter")
    partitioned = spark.read.schema(new_incidents.schema).parquet(scratch_path)

    quarters = [
        row.quarter for row in partitioned.select("quarter").distinct().collect()
    ]
    for quarter in sorted(quarters, key=lambda q: (q is None, q)):
        target.append(
            partitioned.filter(col("quarter").eqNullSafe(quarter)).drop("quarter")
        )
    return target.read()
