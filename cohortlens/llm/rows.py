"""Key, sampling and join helpers for corpus rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from cohortlens.execution import broadcast_if_small
from cohortlens.operators.lookup import split_by_bloom_filter
from cohortlens.operators.ranking import sample_rows
from cohortlens.operators.reshape import union_all

SEED = 42

# Ids may be null or duplicated, so results are joined back to documents on both the id and a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the text hash column of ``DOCUMENT_KEY``. The hash is never null."""
    return xxhash64("text").alias("text_hash")


def sanitize_utf8(name: str) -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD, so that one malformed row cannot fail a job."""
    return make_valid_utf8(name).alias(name)


def private_name(stem: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"{stem}_{uuid.uuid4().hex}"


def uniform(seed: int, *keys: str) -> Column:
    """Return a pseudorandom number in [0, 1) derived only from the seed and keys, so retries are deterministic."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``. Tasks emit about twice that many candidates in total."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return sample_rows(
        df.filter(uniform(SEED, key) < fraction), key, max_rows, SEED + 1
    )


def labelled_sample(
    df: DataFrame, labels: DataFrame, key: str, max_labels: int
) -> DataFrame:
    """Join ``df`` to at most ``max_labels`` sampled labels. Only the sample is broadcast; no text is shuffled."""
    return df.join(broadcast(bounded_sample(labels.dropna(), key, max_labels)), key)


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join on ``DOCUMENT_KEY`` and ``also_on`` with null-safe equality, dropping the join keys of ``results``."""
    aliases = {name: private_name(name) for name in (*DOCUMENT_KEY, *also_on)}
    left_keys = {name: col(name) for name in aliases} | {"text_hash": xxhash64("text")}
    conditions = [
        left_keys[name].eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return docs.join(results.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_sparse_results(
    docs: DataFrame, results: DataFrame, how: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`join_on_document_key` to sparse, checkpointed results, avoiding a shuffle of unmatched documents.

    Small results are broadcast. Otherwise a fixed-size Bloom filter selects the candidate rows for an exact join.
    """
    if (broadcast_df := broadcast_if_small(results)) is not results:
        return join_on_document_key(docs, broadcast_df, how, also_on)
    doc_id = col("doc_id").cast("string").alias("doc_id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs, [doc_id, text_hash()], results.select(doc_id, "text_hash")
    )
    joined_df = join_on_document_key(candidates_df, results, how, also_on)
    return (
        union_all([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )
