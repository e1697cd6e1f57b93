"""Aggregations from event level to entity level, and from entity level to group level.

Every measure here has a fixed-size aggregation buffer, so a skewed key is partially aggregated on the map side
and reaches its reducer as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortlens.execution import checkpoint
from cohortlens.functions.aggregates import (
    ROWS,
    Aggregates,
    first_non_null,
    stable_mean,
    stable_total,
    total,
)
from cohortlens.functions.literals import quoted
from cohortlens.operators.reshape import floating_columns

# Maps output column names to SQL aggregate expressions.
Measures = Mapping[str, str]

# A theta sketch of 2**14 entries is exact up to that cardinality and has a standard error of 0.8% above it.
SKETCH_LOG_ENTRIES = 14


def summarise(df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. Returns exactly one row when there are no keys."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items())
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates onto a DataFrame whose join keys may be skewed.

    Spark would otherwise reuse the aggregate's partitioning, leaving a hot key in one task. Rebalancing puts the
    summary in its own stage, so adaptive query execution broadcasts it if small or splits the skewed partition.
    """
    return df.join(summary_df.hint("rebalance"), list(join_keys), how)


def firsts(columns: Iterable[str], order_by: str) -> dict[str, str]:
    """Build measures for each numeric column's first non-null value. For string columns, see :mod:`.entities`."""
    return {name: first_non_null(name, order_by) for name in columns}


def totals(
    df: DataFrame, columns: Iterable[str], prefix: str = "", over: Aggregates = ROWS
) -> dict[str, str]:
    """Build a sum measure for each column. The sum is 0 when there are no non-null values."""
    float_cols = floating_columns(df)
    return {
        prefix + name: (stable_total if name in float_cols else total)(name, over)
        for name in columns
    }


def means(
    df: DataFrame, columns: Iterable[str], prefix: str = "", over: Aggregates = ROWS
) -> dict[str, str]:
    """Build a mean measure for each column. The mean is null when there are no non-null values."""
    float_cols = floating_columns(df)
    return {
        prefix
        + name: (
            stable_mean(name, over) if name in float_cols else over.mean(quoted(name))
        )
        for name in columns
    }


def entity_rollup(df: DataFrame, key: str, measures: Measures) -> DataFrame:
    """Compute ``measures`` for each non-null ``key``."""
    return summarise(df.filter(f"{quoted(key)} IS NOT NULL"), [key], measures)


def group_with_total(
    df: DataFrame, key: str, measures: Measures, label: str = "Total"
) -> DataFrame:
    """Aggregate by non-null ``key`` and append a grand total (``is_total``) over all rows, even for empty input."""
    groups_df = entity_rollup(df, key, measures).select(
        key, lit(False).alias("is_total"), *measures
    )
    total_df = summarise(df, [], measures).select(
        lit(label).alias(key), lit(True).alias("is_total"), *measures
    )
    return groups_df.unionByName(total_df)


def approx_distinct_with_total(
    df: DataFrame, key: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the exact ``row_count`` and approximate distinct counts in one scan, via :func:`group_with_total`.

    A theta sketch retains a set's smallest hashes, so estimates are unaffected by duplicates or partitioning.
    The grand total is computed by merging the per-group sketches.
    """
    # Hash the values first because sketches ignore empty strings.
    hashes = {
        name: f"nvl2({quoted(col)}, xxhash64({quoted(col)}), NULL)"
        for name, col in distinct_cols.items()
    }
    sketches = {
        name: f"theta_sketch_agg({expr}, {SKETCH_LOG_ENTRIES})"
        for name, expr in hashes.items()
    }
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_LOG_ENTRIES}))"
        for name in distinct_cols
    }
    sketches_df = checkpoint(
        summarise(df, [key], {"row_count": "count(*)", **sketches})
    )
    return group_with_total(
        sketches_df, key, {"row_count": total("row_count"), **estimates}
    )
