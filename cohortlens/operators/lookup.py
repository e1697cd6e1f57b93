"""Late materialisation: select rows by their narrow columns, then read, shuffle and validate only their payloads.

A log stores every version of every key, so most of its size is superseded payloads. A join or window over full rows
would sort and shuffle all of them. These operators select the IDs first, then filter the log by those IDs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cohortlens.execution import broadcast_if_small, checkpoint
from cohortlens.functions.literals import quoted
from cohortlens.operators.ranking import top_k_per_group
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import summarise

# Up to this many IDs are pushed down to the file scan, which then skips row groups and pages with no matches.
MAX_PUSHDOWN_IDS = 4096

# The Bloom filter has at most 2**20 64-bit words, regardless of key count. Each key sets three bits in one word.
_BLOOM_WORD_BITS = 20
_BITS_PER_KEY = 3

# Approximate number of a key's versions that one task validates in sequence. Also the lookback growth factor.
_RUN_LENGTH = 16


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key hash."""
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", expr("1L"), bit))
    return shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS), mask


def split_by_bloom_filter(
    df: DataFrame, key_cols: Sequence[Column | str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and definite non-matches.

    Uses a fixed-size blocked Bloom filter. The false positive rate is about 0.01% for half a million keys and 5% for
    ten million. The key columns must have the same types on both sides.
    """
    word, mask = _bloom_word_and_mask(xxhash64(*map(quoted, keys_df.columns)))
    bloom_df = broadcast(
        keys_df.groupBy(word.alias("_sieve_word")).agg(
            bit_or(mask).alias("_sieve_bits")
        )
    )
    word, mask = _bloom_word_and_mask(xxhash64(*key_cols))
    might_contain = (bloom_df["_sieve_word"] == word) & (
        bloom_df["_sieve_bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame | None:
    """Filter ``df`` to the IDs in the single bigint column of ``ids_df``. Return None if ``ids_df`` is empty.

    A short ID list is pushed down to the scan. For a long list, the range is pushed down and a Bloom filter drops most
    non-matches before the exact join (see :func:`split_by_bloom_filter`), which keeps the broadcast size bounded.
    """
    id_col = quoted(ids_df.columns[0])
    ids = [row[0] for row in ids_df.limit(MAX_PUSHDOWN_IDS + 1).collect()]
    if None in ids:
        raise ValueError(f"Every row needs a {id_col} of its own.")
    if len(ids) <= MAX_PUSHDOWN_IDS:
        return (
            df.filter(f"{id_col} IN ({', '.join(f'{value}L' for value in ids)})")
            if ids
            else None
        )
    ids_df = checkpoint(ids_df)
    in_range_df = df.filter(
        col(id_col).between(*ids_df.agg(F.min(id_col), F.max(id_col)).first())
    )
    return (
        split_by_bloom_filter(in_range_df, [id_col], ids_df)[0]
        .join(ids_df, ids_df.columns, "left_semi")
        .select(*map(quoted, df.columns))
    )


def _find_latest_valid_version(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    is_valid: str,
    num_buckets: int,
) -> DataFrame:
    """Return each ``_key`` with its row count as ``_rows`` and its latest valid row, or null, as ``_version``.

    A key's rows are hashed into ``num_buckets`` buckets, each validated newest first until a row passes. If
    ``num_buckets`` is 0, every key must have a single row, which is validated without a shuffle.
    """
    version = struct(struct(*order_by).alias("age"), struct("*").alias("row"))
    keyed_df = df.select(struct(*by).alias("_key"), version.alias("_version"))
    valid_or_null = f"IF({is_valid}, _version, NULL)"
    if not num_buckets:
        return keyed_df.selectExpr(
            "_key", "1L AS _rows", f"{valid_or_null} AS _version"
        )
    versions = "sort_array(collect_list(_version), false)"
    first_valid = f"aggregate({versions}, get({versions}, -1), (_found, _version) -> coalesce(_found, {valid_or_null}))"
    salted_df = keyed_df.withColumn(
        "_run", pmod(xxhash64("_version.age"), lit(num_buckets))
    )
    per_bucket_df = summarise(
        salted_df, ["_key", "_run"], {"_rows": "count(*)", "_version": first_valid}
    )
    return (
        per_bucket_df
        if num_buckets == 1
        else summarise(
            per_bucket_df,
            ["_key"],
            {"_rows": "sum(_rows)", "_version": "max(_version)"},
        )
    )


def get_latest_valid_records(
    log_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    payload_col: str,
    validator: Callable[[str], str],
) -> DataFrame:
    """Return each key's latest row whose ``payload_col`` passes ``validator``, which maps value SQL to a predicate.

    ``order_by`` lists the columns that sort a key's rows oldest first, and must end in the table's unique bigint ID.
    Initially only the latest row per key is fetched and validated. For keys that fail, the lookback grows to 16 rows,
    then 256 and so on, so even many consecutive invalid rows take few passes. Within the 16-row lookback, rows older
    than the one returned are never validated.
    """
    index_df = log_df.select(struct(*by).alias("_key"), *order_by)
    valid_dfs = []
    pending_df = None
    checked_depth = 0
    lookback = 1
    while checked_depth <= 1 or not pending_df.isEmpty():
        if checked_depth == _RUN_LENGTH:
            # Few keys are still pending, so prune the index to avoid ranking the other keys' history in later passes.
            index_df = checkpoint(
                index_df.join(broadcast_if_small(pending_df), "_key", "left_semi")
            )
        candidates_df = top_k_per_group(
            index_df, ["_key"], [desc(name) for name in order_by], lookback, "_place"
        )
        if checked_depth:
            candidates_df = candidates_df.filter(f"_place > {checked_depth}").join(
                pending_df, "_key", "left_semi"
            )
        if (
            batch_df := filter_by_ids(log_df, candidates_df.select(order_by[-1]))
        ) is None:
            break
        checked_df = checkpoint(
            _find_latest_valid_version(
                batch_df,
                by,
                order_by,
                validator(f"_version.row.{quoted(payload_col)}"),
                lookback // _RUN_LENGTH,
            )
        )
        valid_dfs.append(
            checked_df.filter("_version IS NOT NULL").select("_version.row.*")
        )
        pending_df = checked_df.filter(
            f"_version IS NULL AND _rows >= {lookback - checked_depth}"
        ).select("_key")
        checked_depth = lookback
        lookback = lookback * _RUN_LENGTH
    return union_all(valid_dfs or [log_df.limit(0)])
