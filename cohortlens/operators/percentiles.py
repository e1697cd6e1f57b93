"""Percentile ranks within cohorts, where a single cohort may contain a large share of the table.

A percentile is 100 times the ascending rank divided by the number of peers, with ties given their average rank:
the values 1, 2, 2, 3 get 25, 62.5, 62.5, 100. Neither ``percent_rank`` nor ``cume_dist`` matches this definition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    kll_sketch_get_quantile_double,
    octet_length,
)

from cohortlens.execution import checkpoint
from cohortlens.functions.aggregates import quantile_sketch
from cohortlens.functions.literals import nested_literal, quoted
from cohortlens.operators.ranking import running_total
from cohortlens.operators.reshape import melt_slots, union_all
from cohortlens.operators.rollup import entity_rollup, summarise

# Takes (df, key, cohort, metrics) and returns those columns with each metric replaced by its percentile.
Ranker = Callable[[DataFrame, str, str, Sequence[str]], DataFrame]

# A grid of 255 quantiles is accurate to 0.2 percentile points, and a sketch of this size adds an error of about 0.1.
GRID_BITS = 8
GRID_SIZE = 2**GRID_BITS - 1
SKETCH_SIZE = 3000

# Grids are broadcast up to this total size. Above it, a shuffle join is used.
BROADCAST_GRID_BYTES = 16 * 2**20


def percentile_rank(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add the exact ``percentile`` of ``value_col`` within its cohort, or null if the value or cohort is null.

    Only distinct values are sorted, so ties add no sort cost. Adaptive query execution handles skew from heavily
    tied values when the ranks are joined back, and nulls bypass that join. Scans ``df`` three times.
    """
    is_not_null = " AND ".join(
        f"{quoted(name)} IS NOT NULL" for name in (*by, value_col)
    )
    non_null_df = df.filter(is_not_null)
    counts_df = summarise(non_null_df, [*by, value_col], {"ties": "count(*)"})
    ranked_df = running_total(counts_df, by, [value_col], "ties").select(
        *by,
        value_col,
        expr("(weight_before + (ties + 1) / 2) / weight_total * 100 AS percentile"),
    )
    # The value is the first join key because Spark's fast sort prefix comparison covers only the leading key.
    return union_all(
        [
            non_null_df.join(ranked_df, [value_col, *by], "left"),
            df.filter(f"NOT ({is_not_null})"),
        ]
    )


def _pivot_metrics(
    ranked_df: DataFrame, key: str, cohort: str, metrics: Sequence[str]
) -> DataFrame:
    measures = {
        metric: f"max(percentile) FILTER (WHERE slot = {slot})"
        for slot, metric in enumerate(metrics)
    }
    return summarise(ranked_df, [key, cohort], measures)


def cohort_percentiles(
    df: DataFrame, key: str, cohort: str, metrics: Sequence[str]
) -> DataFrame:
    """Return ``key``, ``cohort`` and each metric replaced by its percentile. All metrics share the same shuffles."""
    ranked_df = percentile_rank(
        melt_slots(df, metrics, keep=[key, cohort]), [cohort, "slot"], "value"
    )
    return _pivot_metrics(ranked_df, key, cohort, metrics)


def _build_quantile_grids(
    df: DataFrame, cohort: str, metrics: Sequence[str]
) -> DataFrame:
    """Compute the number of ``peers`` and a sorted ``grid`` of evenly spaced quantiles per cohort and metric."""
    probabilities = nested_literal(
        [(point + 0.5) / GRID_SIZE for point in range(GRID_SIZE)], "array<double>"
    )
    sketches_sql = ", ".join(quantile_sketch(metric, SKETCH_SIZE) for metric in metrics)
    return (
        entity_rollup(df, cohort, {"sketches": f"array({sketches_sql})"})
        .selectExpr(cohort, "posexplode(sketches) AS (slot, sketch)")
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS peers")
        .filter("peers > 0")
        .select(
            cohort,
            "slot",
            "peers",
            kll_sketch_get_quantile_double("sketch", probabilities).alias("grid"),
        )
    )


def approx_cohort_percentiles(
    df: DataFrame, key: str, cohort: str, metrics: Sequence[str]
) -> DataFrame:
    """Approximate :func:`cohort_percentiles` to within half a percentile point, without sorting the values.

    A value's rank is the midpoint of its lower and upper bound in the cohort's quantile grid, which also handles
    heavily tied values. Both bounds are found by binary search, with one projection per step.
    """
    # Sketches are non-deterministic. Checkpoint so that equal values get the same estimate even if a task is retried.
    grids_df = checkpoint(_build_quantile_grids(df, cohort, metrics))
    size_bytes = grids_df.agg(
        F.sum(octet_length(col(cohort).cast("string")) + 8 * GRID_SIZE)
    ).first()[0]
    if (size_bytes or 0) <= BROADCAST_GRID_BYTES:
        grids_df = broadcast(grids_df)
    search_df = melt_slots(df, metrics, keep=[key, cohort]).join(
        grids_df, [cohort, "slot"], "left"
    )
    search_df = search_df.selectExpr("*", "0 AS below", "0 AS up_to")
    for bit in reversed(range(GRID_BITS)):
        search_df = search_df.withColumns(
            {
                bound_col: expr(
                    f"{bound_col} + IF(grid[{bound_col} + {2**bit - 1}] {op} value, {2**bit}, 0)"
                )
                for bound_col, op in (("below", "<"), ("up_to", "<="))
            }
        )
    estimate = f"least(50 * (below + up_to) / {GRID_SIZE} + 50 / peers, 100)"
    ranked_df = search_df.withColumn(
        "percentile", expr(f"IF(value IS NULL OR peers IS NULL, NULL, {estimate})")
    )
    return _pivot_metrics(ranked_df, key, cohort, metrics)
