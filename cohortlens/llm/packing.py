"""Sequence packing by power-of-two dataset decomposition (Pouransari et al., 2024).

Each document is split into as many maximum-length chunks as fit, and the remainder by the binary representation of its
length: 2,600 tokens become 1024 + 1024 + 512 + 32 + 8. Each chunk is one sequence, and sequences of equal length form
a bucket that training batches are sampled from. There is no padding or truncation, and no sequence spans documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from cohortlens.execution import checkpoint
from cohortlens.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from cohortlens.llm.rows import (
    DOCUMENT_KEY,
    SEED,
    sanitize_utf8,
    join_sparse_results,
    text_hash,
)
from cohortlens.llm.tokens import pack_token_ids, load_encoder, broadcast_tokenizer
from cohortlens.operators.ranking import first_per_group, number_rows
from cohortlens.sources.commits import CommitLog

MAX_LENGTH = 1024


class PackedSequences(NamedTuple):
    """The written chunks of token ids and their layout. Chunks are keyed by document, start offset and checksum."""

    buckets: DataFrame
    layout: DataFrame


def split_power_of_two(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, in order."""
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_tokens[:, None] // chunk_sizes
    chunk_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_tokens)), chunk_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(chunk_sizes, len(doc_tokens)), chunk_counts.ravel()
    )


def decompose_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = MAX_LENGTH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents and split them into power-of-two chunks, without a shuffle.

    Returns one row per chunk with ``doc_id``, ``start`` (offset in the document), ``length``, ``doc_tokens``, ``ids``
    and ``ids_crc32``. ``ids`` holds little-endian unsigned 32-bit integers. ``end_id`` is appended to each tokenized
    ``text``, so a null or empty text yields one chunk of length one. All rows are processed, including duplicates and
    rows with a null id. Empty input produces no chunks. Other columns are read only if listed in ``keep``, and are
    copied to every chunk. Each text is encoded in full by one task, regardless of length.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            token_ids, doc_tokens = load_encoder(tokenizer.value).encode(
                batch["text"], end_id
            )
            doc_indices, lengths = split_power_of_two(doc_tokens, max_length)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc_indices)
                        for name in ("doc_id", *keep)
                    },
                    "start": lengths_to_offsets(lengths)[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": pack_token_ids(token_ids, lengths),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), *keep, sanitize_utf8("text"))
    passthrough_ddl = texts.drop("text").schema.toDDL()
    chunks = map_batches(
        texts,
        tokenize_and_split,
        f"{passthrough_ddl}, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def count_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``, adding ``text_hash`` and the number of ``copies``.

    Only duplicated documents are shuffled, one row from each task that contains them.
    """
    texts = docs.select("doc_id", "text")
    counts = texts.groupBy("doc_id", text_hash()).agg(count("*").alias("copies"))
    duplicate_keys = checkpoint(counts.filter("copies > 1"))
    unique = join_sparse_results(texts, duplicate_keys, "left_anti").select(
        "*", lit(1).alias("copies"), text_hash()
    )
    duplicates = join_sparse_results(texts, duplicate_keys, "inner").select(
        "*", text_hash()
    )
    return unique.unionByName(first_per_group(duplicates, DOCUMENT_KEY, ["copies"]))


def bucket_in_place(chunks: DataFrame, seed: int = SEED) -> DataFrame:
    """Explode the chunks of :func:`count_copies` output into copies and bucket them by length within each partition.

    Each row keeps its token ids and gets a zero-based ``copy`` index, a ``sequence_id`` and an ``offset`` of 0. The
    sequence id is a seeded 63-bit hash of document, copy and start, so it is independent of partitioning. Expect about
    one collision in four billion sequences, growing quadratically beyond that. Each partition is sorted by descending
    length and then by sequence id. Every bucket is therefore one contiguous, pseudorandomly ordered range per file,
    with the copies of a chunk scattered through it, and no Spark shuffle is needed.
    """
    copies = chunks.selectExpr("*", "explode(sequence(0L, copies - 1)) AS copy")
    sequence_id = shiftrightunsigned(
        xxhash64(lit(seed), *DOCUMENT_KEY, "copy", "start"), 1
    )
    sequences = copies.withColumns(
        {"sequence_id": sequence_id, "offset": expr("0L")}
    ).drop("text_hash", "copies")
    return sequences.sortWithinPartitions(desc("length"), "sequence_id")


def bucket_sequences(chunks: DataFrame) -> DataFrame:
    """Build the layout: each chunk without its token ids, plus its ``sequence_id`` and ``offset`` (always 0).

    Sequence ids start at 0 and are contiguous within a bucket. Buckets are ordered by descending length, and chunks by
    document and start, regardless of storage order. Numbering is distributed, so no task has to hold a whole bucket.
    """
    sort_keys = [desc("length"), "doc_id", "start", "ids_crc32", "doc_tokens"]
    numbered = number_rows(
        checkpoint(chunks.drop("ids")), sort_keys, name="sequence_id", start=0
    )
    return numbered.withColumn("offset", lit(0).cast("bigint"))


def write_buckets(chunks: DataFrame, output: str) -> PackedSequences:
    """Write the chunks, partitioned by length, and their layout to Parquet in one atomic commit.

    Token ids are written directly by the tasks that produce them. Only the layout is shuffled.
    """
    spark = chunks.sparkSession
    with CommitLog(spark, output).commit() as commit:
        chunks.write.partitionBy("length").parquet(f"{commit.folder}/buckets")
        buckets = spark.read.schema(chunks.schema).parquet(f"{commit.folder}/buckets")
        bucket_sequences(buckets).write.parquet(f"{commit.folder}/layout")
    return PackedSequences(buckets, spark.read.parquet(f"{commit.folder}/layout"))
