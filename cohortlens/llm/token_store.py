"""Store a corpus as grammar-compressed token ids, in ascending ``doc_id`` order.

A store consists of two Parquet tables written in one commit. ``shards`` has one row per roughly 1.5 million tokens,
holding document ids, document lengths and the shard's Re-Pair grammar. ``parts`` has one row per write task, holding
its global token offset. Files go through Spark's writer, so any file system works and task retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from cohortlens.functions.literals import from_records
from cohortlens.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from cohortlens.llm.grammar import Grammar, compress
from cohortlens.llm.rows import DOCUMENT_KEY, sanitize_utf8, text_hash
from cohortlens.llm.tokens import pack_token_ids, load_encoder, broadcast_tokenizer
from cohortlens.sources.commits import CommitLog

SHARD_TEXT_BYTES = 4 * 2**20

SHARD_SCHEMA = """part int, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, doc_tokens array<bigint>, grammar binary"""
PART_SCHEMA = "part int, part_start bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Rows are megabytes each. Small row groups, size-checked after every row, bound memory and enable row group pruning.
_FILE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store that returns rows of ``DOCUMENT_SCHEMA``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    """

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return the shards with their global ``start`` offset. Broadcasts ``parts`` (one row per write task)."""
        parts = self.spark.read.schema(PART_SCHEMA).parquet(f"{self.folder}/parts")
        shards = self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/shards")
        return shards.join(broadcast(parts), "part").withColumn(
            "start", expr("part_start + start_in_part")
        )

    def documents(self) -> DataFrame:
        """Return all documents in the store."""
        return _read(self.shards(), lambda doc_ids: np.arange(len(doc_ids)))

    def between(self, first_id: int, last_id: int) -> DataFrame:
        """Return documents in an inclusive id range, reading only their shards and decoding only their symbols."""

        def select_rows(doc_ids: pa.Array) -> np.ndarray:
            in_range = pc.and_(
                pc.greater_equal(doc_ids, first_id), pc.less_equal(doc_ids, last_id)
            )
            return pc.indices_nonzero(in_range).to_numpy()

        overlaps = (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
        return _read(self.shards().filter(overlaps), select_rows)


def _read(
    shards: DataFrame, select_rows: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for start, doc_ids, doc_tokens, grammar_bytes in zip(*batch.columns):
                grammar = Grammar.from_bytes(grammar_bytes.as_buffer())
                lengths = doc_tokens.values.to_numpy()
                if not len(rows := select_rows(doc_ids.values)):
                    continue
                starts = lengths_to_offsets(lengths)[rows]
                ids = (
                    grammar.decode()
                    if len(rows) == len(lengths)
                    else grammar.extract(starts[0], lengths[rows].sum())
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values.take(rows),
                        "start": start.as_py() + starts,
                        "n_tokens": lengths[rows],
                        "ids": pack_token_ids(ids, lengths[rows]),
                    }
                )

    return map_batches(
        shards.select("start", "doc_ids", "doc_tokens", "grammar"),
        decode,
        DOCUMENT_SCHEMA,
    )


def write_token_store(
    docs: DataFrame,
    output: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenStore:
    """Tokenize each full ``text``, append ``end_id``, and write the ids to a new commit under ``output``.

    Null text is treated as empty, and duplicate rows are retained. Null ids sort first, and ties on ``doc_id`` are
    broken by text hash. Empty input produces an empty store. The text is range-partitioned in a single shuffle, and
    other columns are not read. A text that exceeds the shard size is not split; it produces a larger shard.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in slice_batches(batches, size=shard_text_bytes):
            ids, doc_tokens = load_encoder(tokenizer.value).encode(
                batch["text"], end_id
            )
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "start_in_part": [tokens_written],
                    "n_tokens": [len(ids)],
                    "first_doc_id": pa.repeat(pc.min(batch["doc_id"]), 1),
                    "last_doc_id": pa.repeat(pc.max(batch["doc_id"]), 1),
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "doc_tokens": pa.ListArray.from_arrays([0, len(batch)], doc_tokens),
                    "grammar": [compress(ids).to_bytes()],
                }
            )
            tokens_written += len(ids)

    texts = docs.select(
        col("doc_id").cast("bigint"), text_hash(), sanitize_utf8("text")
    )
    sorted_texts = texts.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    shards = map_batches(
        sorted_texts.withColumn("part", spark_partition_id()), encode, SHARD_SCHEMA
    )
    with CommitLog(spark, output).commit() as commit:
        shards.write.options(**_FILE_OPTIONS).parquet(f"{commit.folder}/shards")
        stored_shards = spark.read.schema(SHARD_SCHEMA).parquet(
            f"{commit.folder}/shards"
        )
        part_sizes = dict(
            sorted(stored_shards.groupBy("part").sum("n_tokens").collect())
        )
        part_offsets = zip(
            part_sizes,
            lengths_to_offsets(np.array(list(part_sizes.values()), np.int64)).tolist(),
        )
        from_records(spark, part_offsets, PART_SCHEMA).write.parquet(
            f"{commit.folder}/parts"
        )
    return TokenStore(spark, commit.folder)


def open_token_store(spark: SparkSession, output: str) -> TokenStore:
    """Open the latest committed token store under ``output``."""
    latest = CommitLog(spark, output).latest()
    if latest is None:
        raise FileNotFoundError(f"No complete token store under {output}.")
    return TokenStore(spark, latest.folder)
