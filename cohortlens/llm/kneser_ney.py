"""Interpolated modified Kneser-Ney byte n-gram models (Chen and Goodman, 1998), stored as a Spark DataFrame.

Byte-level models need no word segmentation, treat all scripts alike, and have no out-of-vocabulary tokens. Each n-gram
is packed into an integer with its last byte least significant, so a bit mask gives a suffix and a right shift gives
the context.

    P(byte | context) = mass(context, byte) + backoff(context) * P(byte | context without its first byte)

A single DataFrame holds multiple models, keyed by ``MODEL_KEY``. It is never collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, forall, lit, shiftright, when

from cohortlens.execution import broadcast_if_small, checkpoint
from cohortlens.llm.batches import (
    Batches,
    lookup_values,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    text_bytes,
)
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import summarise

MODEL_KEY = ["lang", "fold"]
MODEL_KEY_SCHEMA = "lang string, fold int"
SUPPORTED_ORDERS = range(1, 8)

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# N-grams are counted in batches of COUNTING_BYTES, each processed in windows of _WINDOW_BYTES.
COUNTING_BYTES = 32 * 2**20
_WINDOW_BYTES = 2 * 2**20

# Start and end sentinels. Neither byte occurs in valid UTF-8.
_BEGIN, _END = b"\xfe", b"\xff"


def iter_ngram_windows(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams (one per byte and end sentinel) and per-text n-gram counts for each window of texts."""
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    window_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // _WINDOW_BYTES, prepend=-1)
    )
    for start, stop in zip(window_starts, [*window_starts[1:], len(texts)]):
        padded = b"".join(_BEGIN * 7 + text + _END for text in texts[start:stop])
        int64_view = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
        counts = lengths[start:stop]
        is_ngram = np.ones(len(int64_view), bool)
        is_ngram[
            concat_ranges(
                lengths_to_offsets(counts + 7)[1:-1] - 7, np.full(len(counts) - 1, 7)
            )
        ] = False
        yield (int64_view & (256**order - 1))[is_ngram], counts


def shard_of(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash the last two context bytes to a shard ID, so an n-gram shares a shard with its suffixes of 3+ bytes."""
    return ((ngrams >> 8) & 0xFFFF) * 40503 % 65537 % num_shards


def shard_expression(num_shards: int) -> str:
    """Return the Spark SQL equivalent of :func:`shard_of` for the ``gram`` column."""
    return f"int((shiftright(gram, 8) & 65535) * 40503 % 65537 % {num_shards})"


def group_by_shard(
    key: dict[str, pa.Scalar], shard_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the columns into lists, one row per shard, which shuffles far less data than one row per n-gram."""
    sort_indices = np.lexsort((columns["grams"], shard_ids))
    unique_shards, shard_sizes = np.unique(shard_ids, return_counts=True)
    key_columns = {
        name: pa.repeat(value, len(unique_shards)) for name, value in key.items()
    }
    list_columns = {
        name: pa.ListArray.from_arrays(
            lengths_to_offsets(shard_sizes), values[sort_indices]
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {**key_columns, "shard": unique_shards.astype(np.int32), **list_columns}
    )


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per model, using map-side aggregation before the shuffle."""
    num_shards = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=COUNTING_BYTES):
            keys = pa.table(batch.select(MODEL_KEY)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            model_groups = keys.group_by(MODEL_KEY, use_threads=False).aggregate(
                [("row", "list")]
            )
            for model_idx, row_indices in enumerate(model_groups["row_list"]):
                windows = iter_ngram_windows(
                    text_bytes(batch["text"].take(row_indices.values)), order
                )
                window_ngrams, window_counts = pa.concat_arrays(
                    [pc.value_counts(pa.array(ngrams)) for ngrams, _ in windows]
                ).flatten()
                ngrams, inverse_indices = np.unique(
                    window_ngrams.to_numpy(), return_inverse=True
                )
                counts = np.bincount(inverse_indices, window_counts.to_numpy()).astype(
                    np.int32
                )
                key = {name: model_groups[name][model_idx] for name in MODEL_KEY}
                yield group_by_shard(
                    key, shard_of(ngrams, num_shards), grams=ngrams, counts=counts
                )

    schema = f"{MODEL_KEY_SCHEMA}, shard int, grams array<bigint>, counts array<int>"
    partial_counts_df = map_batches(
        texts_df.select(*MODEL_KEY, "text"), count_partition, schema
    ).repartition(*MODEL_KEY, "shard")
    exploded_df = partial_counts_df.selectExpr(
        *MODEL_KEY, "shard", "inline(arrays_zip(grams, counts)) AS (gram, count)"
    )
    return summarise(
        exploded_df, [*MODEL_KEY, "shard", "gram"], {"count": "sum(count)"}
    ).drop("shard")


def _adjusted_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Return counts for every order ``n``. Lower orders use continuation counts (distinct preceding bytes)."""
    order_dfs = [counts_df.withColumn("n", lit(order))]
    if order > 1:
        suffixes_df = counts_df.selectExpr(
            *MODEL_KEY, "gram", f"explode(sequence(1, {order - 1})) AS n"
        )
        suffixes_df = suffixes_df.withColumn(
            "gram", expr("gram & (shiftleft(1L, 8 * n + 8) - 1)")
        ).distinct()
        order_dfs.append(
            suffixes_df.groupBy(
                *MODEL_KEY, "n", expr("gram & (shiftleft(1L, 8 * n) - 1) AS gram")
            ).count()
        )
    return union_all(order_dfs)


def _estimate_discounts(adjusted_df: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per model and order from the number of n-grams with counts of 1 to 4."""
    count_of_counts_df = summarise(
        adjusted_df,
        [*MODEL_KEY, "n"],
        {f"n{k}": f"count_if(count = {k})" for k in range(1, 5)},
    )
    discount_exprs = (
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in range(1, 4)
    )
    estimated = expr(f"array({', '.join(discount_exprs)})")
    fallback = lit(list(FALLBACK_DISCOUNTS))
    is_valid = forall(estimated, lambda discount: discount > 0) & (col("n4") > 0)
    return count_of_counts_df.select(
        *MODEL_KEY,
        "n",
        when(is_valid, estimated).otherwise(fallback).alias("discounts"),
    )


def estimate(texts_df: DataFrame, order: int) -> DataFrame:
    """Train on all texts and return the ``mass`` and context ``backoff`` for each model, order ``n`` and ``gram``.

    Each context has at most 256 rows, which bounds the size of a window partition.
    """
    if order not in SUPPORTED_ORDERS:
        raise ValueError(
            f"order must be from {SUPPORTED_ORDERS[0]} to {SUPPORTED_ORDERS[-1]}."
        )
    adjusted_df = checkpoint(
        _adjusted_counts(checkpoint(count_ngrams(texts_df, order)), order)
    )
    with_discounts_df = adjusted_df.join(
        broadcast_if_small(checkpoint(_estimate_discounts(adjusted_df))),
        [*MODEL_KEY, "n"],
    )
    discount = expr("discounts[int(least(count, 3)) - 1]")
    context_window = Window.partitionBy(*MODEL_KEY, "n", shiftright("gram", 8))
    total = F.sum("count").over(context_window)
    mass = (col("count") - discount) / total
    backoff = F.sum(discount).over(context_window) / total
    return checkpoint(
        with_discounts_df.select(
            *MODEL_KEY, "n", "gram", mass.alias("mass"), backoff.alias("backoff")
        )
    )


def ngram_probabilities(
    model_rows: pa.Table, ngrams: np.ndarray, order: int
) -> np.ndarray:
    """Return P(last byte | context) for each n-gram, given one model's rows covering the n-grams' shard."""
    orders, model_ngrams, mass, backoff = (
        model_rows[name].to_numpy() for name in ("n", "gram", "mass", "backoff")
    )
    probabilities = np.full(len(ngrams), 1 / 256)
    for n in range(1, order + 1):
        order_mask = orders == n
        suffixes = ngrams & (256**n - 1)
        probabilities *= lookup_values(
            model_ngrams[order_mask] >> 8,
            backoff[order_mask],
            suffixes >> 8,
            default=1.0,
        )
        probabilities += lookup_values(
            model_ngrams[order_mask], mass[order_mask], suffixes, default=0.0
        )
    return probabilities
