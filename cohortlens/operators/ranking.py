"""Distributed row numbering, running totals and top-k selection that never need a whole group in one task.

A plain window function sorts each group, or the whole table, in a single task. These operators instead
range-partition the rows into slices of similar size, so a large group spans many slices. Each slice is processed
independently and offset by the totals of the preceding slices. Rows are shuffled once, and the data that determines
the slice boundaries is checkpointed before any counts are taken.

Every ``order_by`` must end in a column that is unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cohortlens.execution import broadcast_if_small, partition_count, checkpoint
from cohortlens.functions.literals import nested_literal, quoted
from cohortlens.operators.rollup import summarise

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROW_MASK = 2**33 - 1

# Slices are hash-partitioned by slice ID, so tasks are balanced only if there are several slices per partition.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 8


def number_rows(
    df: DataFrame,
    order_by: Order,
    by: Sequence[str] = (),
    name: str = "place",
    start: int = 1,
) -> DataFrame:
    """Add a consecutive bigint row number within each ``by`` group, or across the whole table."""
    if by:
        numbered_df = number_rows(df, [*by, *order_by], name="_overall").withColumn(
            "_group", struct(*by)
        )
        offsets_df = broadcast_if_small(
            checkpoint(summarise(numbered_df, ["_group"], {"_first": "min(_overall)"}))
        )
        row_number_sql = f"_overall - _first + {start} AS {quoted(name)}"
        return numbered_df.join(offsets_df, "_group").selectExpr(
            *map(quoted, df.columns), row_number_sql
        )

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index_sql = f"monotonically_increasing_id() & {_ROW_MASK} AS _row"
    sliced_df = checkpoint(
        sorted_df.selectExpr("*", "spark_partition_id() AS _slice", row_index_sql)
    )
    slice_offset = get(
        nested_literal(_collect_slice_offsets(sliced_df, start), "array<bigint>"),
        "_slice",
    )
    return sliced_df.withColumn(name, slice_offset + col("_row")).drop("_slice", "_row")


def _collect_slice_offsets(sliced_df: DataFrame, start: int) -> list[int]:
    """Return the first row number of each slice. Collects at most one count per shuffle partition."""
    leading_slices = range(partition_count(sliced_df) - 1)
    row_counts = (
        dict(sliced_df.groupBy("_slice").count().collect()) if leading_slices else {}
    )
    return list(
        accumulate(
            (row_counts.get(index, 0) for index in leading_slices), initial=start
        )
    )


def running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add ``weight_before``, the sum of ``weight`` over a group's preceding rows, and the group's ``weight_total``.

    ``order_by`` takes column names, all sorted ascending.
    """
    input_df = checkpoint(df)
    preceding, total = _preceding_and_total_sums(
        weight, Window.partitionBy("_slice", *by).orderBy(*order_by)
    )
    if partition_count(input_df) > 1:
        sliced_df = _with_cross_slice_weights(
            _with_slice(input_df, [*by, *order_by]), by, weight
        )
        preceding = preceding + col("_earlier")
        total = total + col("_others")
    else:
        sliced_df = input_df.coalesce(1).withColumn("_slice", spark_partition_id())
    return sliced_df.select(
        *map(quoted, df.columns),
        preceding.alias("weight_before"),
        total.alias("weight_total"),
    )


def _with_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_slice`` without shuffling ``df``, by binary search over range bounds from a deterministic sample."""
    num_bits = (_SLICES_PER_PARTITION * partition_count(df) - 1).bit_length()
    key = struct(*keys)
    sample_df = sample_rows(
        df.select(key.alias("key")), "key", _SAMPLES_PER_SLICE * 2**num_bits, seed=0
    )
    bounds_sql = f"filter(sort_array(collect_list(key)), (bound, place) -> place % {_SAMPLES_PER_SLICE} = 0)"
    bounds = sample_df.selectExpr(bounds_sql).scalar()
    sliced_df = df.withColumn("_slice", lit(0))
    for bit in reversed(range(num_bits)):
        mid = col("_slice") + 2**bit
        sliced_df = sliced_df.withColumn(
            "_slice", when(get(bounds, mid) <= key, mid).otherwise(col("_slice"))
        )
    return sliced_df


def _preceding_and_total_sums(weight: str, window: WindowSpec) -> tuple[Column, Column]:
    """Return the sums of ``weight`` over the preceding rows and over the whole window partition."""
    running_sum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return running_sum - col(weight), total


def _with_cross_slice_weights(
    sliced_df: DataFrame, by: Sequence[str], weight: str
) -> DataFrame:
    """Add each group's total weight in preceding slices (``_earlier``) and in all other slices (``_others``).

    The window runs over one row per group and slice. Only the first and last group in a slice can span other
    slices, so at most two rows per shuffle partition are broadcast.
    """
    join_key = struct("_slice", *by).alias("_piece")
    preceding, group_total = _preceding_and_total_sums(
        "_own", Window.partitionBy(*by).orderBy("_slice")
    )
    offsets_df = (
        summarise(sliced_df, ["_slice", *by], {"_own": f"sum({quoted(weight)})"})
        .select(
            join_key,
            preceding.alias("_earlier"),
            (group_total - col("_own")).alias("_others"),
        )
        .filter("_earlier != 0 OR _others != 0")
    )
    return (
        sliced_df.select("*", join_key)
        .join(broadcast(offsets_df), "_piece", "left")
        .fillna(0, ["_earlier", "_others"])
    )


def top_k(df: DataFrame, order_by: Order, k: int, name: str = "place") -> DataFrame:
    """Return the top ``k`` rows with their rank. Only each partition's local top ``k`` rows are shuffled."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(name, row_number().over(Window.orderBy(*order_by)).cast("bigint"))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank in the group.

    Up to the window group limit threshold, Spark prunes each partition to ``k`` rows per group before the shuffle.
    A larger ``k`` falls back to :func:`number_rows`.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked_df = number_rows(df, order_by, by, name)
    return ranked_df.filter(f"{name} <= {k}").withColumn(name, expr(f"bigint({name})"))


def first_per_group(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group with all its columns."""
    return top_k_per_group(df, by, order_by, 1, "_place").drop("_place")


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly by hashing the unique ``key``, so the result is independent of storage order."""
    return df.orderBy(xxhash64(lit(seed), key), key).limit(size)
