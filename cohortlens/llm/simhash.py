"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

Split two 64-bit fingerprints into a ring of m segments. If they differ in at most d bits, there is a starting segment
from which every chain of l consecutive segments differs in at most l * d / m bits. Short chains must match exactly, so
they serve as bucket keys, one per starting segment. Longer chains prune the candidate pairs within a bucket, and only
the remaining pairs get the full Hamming distance check. The filter has no false negatives.

Identical fingerprints are deduplicated first, oversized buckets are split without losing matches, and tasks emit
spanning forests instead of all matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from cohortlens.execution import broadcast_if_small, checkpoint
from cohortlens.llm.batches import (
    Batches,
    map_batches,
    slice_batches,
    text_bytes,
    rebatch_by_key,
)
from cohortlens.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_BATCH,
    connected_components,
    spanning_forest,
)
from cohortlens.llm.rows import (
    DOCUMENT_KEY,
    join_sparse_results,
    private_name,
    text_hash,
)
from cohortlens.operators.ranking import top_k_per_group
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import join_summary, summarise

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15
_MEMBER_BATCH_SIZE = 50_000
_BUCKET_KEY_SQL = "xxhash64(start, mask, turned & mask)"


@dataclass(frozen=True)
class SimHashConfig:
    """Hamming distance threshold and candidate search settings. Only ``max_distance`` affects results.

    Buckets with more than ``bucket_size`` distinct fingerprints are split.
    """

    max_distance: int = 2
    segments: int = 8
    bucket_size: int = 4096

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance < self.segments
            or FINGERPRINT_BITS % self.segments
        ):
            raise ValueError(
                f"segments must divide {FINGERPRINT_BITS} and exceed max_distance, which cannot be negative."
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError("bucket_size must be at least 2 ** max_distance.")

    def chains(self) -> dict[int, int]:
        """Map each Hamming distance threshold to the bitmask of its longest chain, excluding the full ring."""
        return {
            bits * self.max_distance // FINGERPRINT_BITS: 2**bits - 1
            for bits in range(0, FINGERPRINT_BITS, FINGERPRINT_BITS // self.segments)
        }


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text. Lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the bigint ``fingerprint`` of each document's full ``text``.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are space-joined, and duplicates
    are counted. A bit is set if it is set in over half of the shingles' XXH64 hashes. Text with fewer than
    ``shingle_words`` words forms a single shingle, and null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            values = [
                fingerprint(text, shingle_words) for text in text_bytes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_hash(), "text")
    return map_batches(
        texts,
        fingerprint_batches,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def _assign_buckets(distinct_fingerprints: DataFrame, ring: SimHashConfig) -> DataFrame:
    """Assign fingerprints to buckets of bounded size, with ``turned`` rotated so its chain starts at the lowest bit.

    A bucket's members agree on its masked bits. An oversized bucket's other bits are split into ``max_distance + 1``
    parts, so any matching pair agrees on at least one part and shares the sub-bucket that adds it to the mask.
    """
    n_parts = ring.max_distance + 1
    unmasked_bits_sql = f"filter(transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit)), bit -> (mask & bit) = 0)"
    refined_masks_sql = f"""transform(sequence(0, {n_parts - 1}), part ->
        aggregate(filter({unmasked_bits_sql}, (bit, place) -> place % {n_parts} = part), mask, (wider, bit) -> wider | bit))"""
    members = distinct_fingerprints.selectExpr(
        "fingerprint",
        f"explode(sequence(0, {FINGERPRINT_BITS - 1}, {FINGERPRINT_BITS // ring.segments})) AS start",
    )
    members = members.selectExpr(
        "*",
        f"shiftrightunsigned(fingerprint, start) | shiftleft(fingerprint, {FINGERPRINT_BITS} - start) AS turned",
        f"{ring.chains()[0]}L AS mask",
    )
    finalized_dfs = []
    while True:
        members = members.withColumn("bucket", expr(_BUCKET_KEY_SQL))
        sizes = summarise(members, ["bucket", "mask"], {"size": "count(*)"})
        oversized_buckets = checkpoint(
            sizes.filter(f"size > {ring.bucket_size}").selectExpr(
                "bucket", "mask", f"{refined_masks_sql} AS finer"
            )
        )
        if oversized_buckets.count() == 0:
            return union_all(
                [
                    df.select("bucket", "turned", "fingerprint")
                    for df in (*finalized_dfs, members)
                ]
            )
        joined_df = members.join(
            broadcast_if_small(oversized_buckets), ["bucket", "mask"], "left"
        )
        finalized_dfs.append(joined_df.filter("finer IS NULL"))
        members = checkpoint(
            joined_df.selectExpr(
                "fingerprint", "start", "turned", "explode(finer) AS mask"
            )
        )


def _find_bucket_edges(batches: Batches, ring: SimHashConfig) -> Batches:
    for members in rebatch_by_key(batches, "bucket", _MEMBER_BATCH_SIZE):
        sizes = np.unique(members["bucket"].to_numpy(), return_counts=True)[1]
        sizes = np.repeat(sizes, sizes)
        # Sort the largest buckets first, so those that still have pairs at a given offset form a prefix of the rows.
        order = np.argsort(-sizes, kind="stable")
        bucket_ids, rotated, fingerprints = (
            members[name].to_numpy()[order]
            for name in ("bucket", "turned", "fingerprint")
        )
        ends = np.searchsorted(-sizes[order], -np.arange(1, sizes.max()))
        edges, n_edges = [np.empty((2, 0), np.int64)], 0
        for offset, end in enumerate(ends, start=1):
            candidates = np.flatnonzero(
                bucket_ids[offset:end] == bucket_ids[: end - offset]
            )
            diff_bits = rotated[offset:end] ^ rotated[: end - offset]
            for threshold, chain_mask in islice(ring.chains().items(), 1, None):
                candidates = candidates[
                    np.bitwise_count(diff_bits[candidates] & chain_mask) <= threshold
                ]
            pairs = np.stack(
                [fingerprints[candidates], fingerprints[candidates + offset]]
            )
            edges.append(
                pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= ring.max_distance,
                ]
            )
            if (n_edges := n_edges + edges[-1].shape[1]) > EDGES_PER_BATCH:
                edges = [np.stack(spanning_forest(*np.hstack(edges)))]
                n_edges = 0
        yield pa.record_batch(
            list(spanning_forest(*np.hstack(edges))), ["node", "root"]
        )


def cluster_fingerprints(
    fingerprints_df: DataFrame, ring: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``root``, the smallest ``fingerprint`` in each row's connected component, to a checkpointed DataFrame."""
    buckets = _assign_buckets(
        checkpoint(fingerprints_df.select("fingerprint").distinct()), ring
    )
    partitioned_df = buckets.repartition("bucket").sortWithinPartitions("bucket")
    roots = connected_components(
        map_batches(partitioned_df, partial(_find_bucket_edges, ring=ring), EDGE_SCHEMA)
    )
    clustered_df = fingerprints_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return clustered_df.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, ring: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Extend :func:`compute_fingerprints` with ``component_id`` (the component's smallest ``doc_id``) and ``kept``.

    Returns one row per input row. Null and blank texts are matched like any others. Each component keeps its smallest
    id, with nulls last and ties broken by ``text_hash``; identical rows get the same result. Empty input returns no
    rows, and other columns are not read. Each text is hashed in full by one task, using memory linear in its length.
    """
    clustered_df = checkpoint(
        cluster_fingerprints(
            checkpoint(compute_fingerprints(docs, shingle_words)), ring
        )
    )
    sort_key_sql = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    representatives = summarise(
        clustered_df, ["root"], {"keeper": f"min({sort_key_sql})"}
    )
    return join_summary(clustered_df, representatives, ["root"]).selectExpr(
        *DOCUMENT_KEY,
        "fingerprint",
        "keeper.doc_id AS component_id",
        f"keeper = {sort_key_sql} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, ring: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one full row of ``docs`` per :func:`find_near_duplicates` component, even with duplicate rows."""
    results = (
        find_near_duplicates(docs, shingle_words, ring)
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    hash_col, rank_col = map(private_name, ("digest", "place"))
    duplicate_keys = checkpoint(results.filter("NOT kept OR count > 1"))
    unique_docs = join_sparse_results(
        docs, duplicate_keys.select(*DOCUMENT_KEY), "left_anti"
    )
    if (
        retained_keys := duplicate_keys.filter("kept").select(*DOCUMENT_KEY)
    ).count() == 0:
        return unique_docs
    duplicate_docs = join_sparse_results(docs, retained_keys, "left_semi").withColumn(
        hash_col, text_hash()
    )
    deduplicated_docs = top_k_per_group(
        duplicate_docs,
        ["doc_id", hash_col],
        [xxhash64(to_json(struct("*")))],
        1,
        rank_col,
    )
    return unique_docs.union(deduplicated_docs.drop(hash_col, rank_col))
