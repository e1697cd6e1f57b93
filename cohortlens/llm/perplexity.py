"""Classify document quality by perplexity under a per-language model trained on trusted text.

Documents are split into two folds by text hash, and each is scored by the model trained on the other fold. No model
scores its own training data, so trusted documents provide a baseline for good held-out text.

Scoring is a sharded join. Documents are hash-partitioned into blocks of bounded size, each block's distinct n-grams
are looked up in the model shards, and the results are joined back to the block. The text is shuffled once, in
compressed form, and the shuffle output is read twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from cohortlens.execution import broadcast_if_small, checkpoint
from cohortlens.llm import kneser_ney
from cohortlens.llm.batches import (
    Batches,
    lookup_values,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    text_bytes,
)
from cohortlens.llm.kneser_ney import MODEL_KEY, MODEL_KEY_SCHEMA
from cohortlens.llm.rows import DOCUMENT_KEY, join_sparse_results, text_hash
from cohortlens.operators.rollup import join_summary, summarise

_BLOCK_KEY = [*MODEL_KEY, "block"]
_SHARD_KEY = [*MODEL_KEY, "shard", "replica"]

# Each shard replica serves roughly this many blocks' worth of n-gram lookups.
_BLOCKS_PER_REPLICA = 8

# Quantiles are computed over all trusted documents, with log perplexities rounded up to this step.
_LOG_STEP = 0.001


@dataclass(frozen=True)
class ShardingSettings:
    """Text bytes per block and model rows per shard. These bound task memory and do not affect results."""

    block_bytes: int = 16 * 2**20
    shard_rows: int = 50_000


@dataclass(frozen=True)
class CutoffSettings:
    """A language's threshold is ``margin`` times the ``quantile`` of its trusted documents' perplexities.

    The quantile alone would reject a fixed fraction of good documents by construction. A single rare word can dominate
    the perplexity of a very short text, so each text also gets a total ``allowance`` of excess surprisal, in nats.

    A small sample can estimate a language's typical perplexity, but not its upper tail. The offset from the typical
    value to the quantile is therefore also pooled across all languages, and the pooled estimate has the same weight as
    ``pooled_documents`` documents in the language itself.
    """

    quantile: float = 0.99
    margin: float = 1.5
    allowance: float = 100.0
    pooled_documents: float = 5.0


def _add_key_columns(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        text_hash(),
        expr("coalesce(lang, '') AS lang"),
        "text",
    )
    return keyed_docs.selectExpr(
        "*",
        "int(text_hash & 1) AS fold",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
    )


def train(docs: DataFrame, order: int) -> DataFrame:
    """Train n-gram models on all ``docs``, keyed by language and by the fold that each model will score."""
    texts = (
        _add_key_columns(docs).where("text != ''").withColumn("fold", 1 - col("fold"))
    )
    return kneser_ney.estimate(texts, order)


def _compress_texts(batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches):
        compressed = pa.array(map(compress, text_bytes(batch["text"])), pa.binary())
        yield batch.drop_columns("text").append_column("packed", compressed)


def _decompress_texts(block: pa.Table) -> list[bytes]:
    return list(
        map(zstandard.ZstdDecompressor().decompress, block["packed"].to_pylist())
    )


def _lookup_log_probabilities(
    requests: DataFrame,
    model: DataFrame,
    block_counts: DataFrame,
    num_shards: int,
    order: int,
) -> DataFrame:
    """Add ``log_probabilities`` to ``requests``. Each shard holds all short n-grams and is replicated as load grows."""
    replica_span = num_shards * _BLOCKS_PER_REPLICA
    shard_ids_sql = f"IF(n < 3, sequence(0, {num_shards - 1}), array({kneser_ney.shard_expression(num_shards)}))"
    replicas = model.join(block_counts, MODEL_KEY).selectExpr(
        "*", f"explode({shard_ids_sql}) AS shard"
    )
    replicas = replicas.selectExpr(
        "*", f"explode(sequence(0, (blocks - 1) DIV {replica_span})) AS replica"
    ).drop("blocks")

    def lookup_in_shard(shard_requests: pa.Table, model_rows: pa.Table) -> pa.Table:
        ngrams = shard_requests["grams"].combine_chunks()
        log_probs = np.log(
            kneser_ney.ngram_probabilities(
                model_rows, ngrams.flatten().to_numpy(), order
            )
        ).astype(np.float32)
        log_prob_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(ngrams.value_lengths().to_numpy()), log_probs
        )
        responses = shard_requests.select([*_BLOCK_KEY, "grams"]).append_column(
            "log_probabilities", log_prob_lists
        )
        return responses if len(model_rows) else responses[:0]

    grouped_requests = requests.selectExpr(
        "*", f"block DIV {replica_span} AS replica"
    ).groupBy(*_SHARD_KEY)
    schema = f"{MODEL_KEY_SCHEMA}, block bigint, grams array<bigint>, log_probabilities array<float>"
    return grouped_requests.cogroup(replicas.groupBy(*_SHARD_KEY)).applyInArrow(
        lookup_in_shard, schema
    )


def score(
    docs: DataFrame, model: DataFrame, sharding: ShardingSettings = ShardingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang`` and full-text ``n_bytes`` and ``perplexity`` for each row of ``docs``.

    A null language is treated as ''. Perplexity is infinite for null or empty text, and otherwise null if there is
    no matching model.
    """
    model_sizes = summarise(model, MODEL_KEY, {"rows": "count(*)", "n": "max(n)"})
    max_rows, order = model_sizes.selectExpr(
        "coalesce(max(rows), 1)", "coalesce(max(n), 1)"
    ).first()
    num_shards = math.ceil(max_rows / sharding.shard_rows)

    def build_requests(block: pa.Table) -> pa.Table:
        windows = kneser_ney.iter_ngram_windows(_decompress_texts(block), order)
        ngrams = (
            pa.chunked_array([pa.array(ngrams).unique() for ngrams, _ in windows])
            .unique()
            .to_numpy()
        )
        key = {name: block[name][0] for name in _BLOCK_KEY}
        return pa.table(
            kneser_ney.group_by_shard(
                key, kneser_ney.shard_of(ngrams, num_shards), grams=ngrams
            )
        )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        known_ngrams, log_probs = (
            block_responses[name].combine_chunks().flatten().to_numpy()
            for name in ("grams", "log_probabilities")
        )
        perplexities = []
        for ngrams, counts in kneser_ney.iter_ngram_windows(
            _decompress_texts(block), order
        ):
            log_likelihoods = np.add.reduceat(
                lookup_values(known_ngrams, log_probs.astype(float), ngrams, np.nan),
                lengths_to_offsets(counts)[:-1],
            )
            perplexities.append(
                np.where(counts > 1, np.exp(-log_likelihoods / counts), np.inf)
            )
        scores = pa.array(np.concatenate(perplexities), from_pandas=True)
        return block.select([*DOCUMENT_KEY, "lang", "n_bytes"]).append_column(
            "perplexity", scores
        )

    keyed_docs = _add_key_columns(docs)
    block_count_agg = {"blocks": f"ceil(sum(n_bytes + 100) / {sharding.block_bytes})"}
    block_counts = broadcast_if_small(
        checkpoint(summarise(keyed_docs, MODEL_KEY, block_count_agg))
    )
    assigned_docs = keyed_docs.join(block_counts, MODEL_KEY).withColumn(
        "block", pmod(xxhash64(*DOCUMENT_KEY), "blocks")
    )
    assigned_docs = assigned_docs.select(*_BLOCK_KEY, *DOCUMENT_KEY, "n_bytes", "text")
    blocks = map_batches(
        assigned_docs,
        _compress_texts,
        assigned_docs.drop("text").withColumn("packed", expr("binary(NULL)")).schema,
    )

    request_schema = f"{MODEL_KEY_SCHEMA}, block bigint, shard int, grams array<bigint>"
    responses = _lookup_log_probabilities(
        blocks.groupBy(*_BLOCK_KEY).applyInArrow(build_requests, request_schema),
        model,
        block_counts,
        num_shards,
        order,
    )
    schema = "doc_id bigint, text_hash bigint, lang string, n_bytes bigint, perplexity double"
    return (
        blocks.groupBy(*_BLOCK_KEY)
        .cogroup(responses.groupBy(*_BLOCK_KEY))
        .applyInArrow(score_block, schema)
    )


def compute_thresholds(trusted_scores: DataFrame, cutoff: CutoffSettings) -> DataFrame:
    """Compute each language's ``threshold``. Rounding bounds the size of the histogram used to aggregate quantiles.

    The pooled offset can only raise a threshold, since a language's own trusted documents are known to be good.
    """
    finite_scores = trusted_scores.where(col("perplexity") < math.inf)
    binned_scores = finite_scores.withColumn(
        "step", ceil(log("perplexity") / _LOG_STEP)
    )
    quantile_sql = (
        f"percentile_disc({float(cutoff.quantile)}) WITHIN GROUP (ORDER BY step)"
    )
    language_stats = summarise(
        binned_scores,
        ["lang"],
        {"trusted": "count(*)", "own": quantile_sql, "typical": "round(avg(step))"},
    )
    residuals = join_summary(binned_scores, language_stats, ["lang"]).selectExpr(
        "step - typical AS step"
    )
    pooled_quantile = col("typical") + residuals.selectExpr(quantile_sql).scalar()
    pooled_weight = cutoff.pooled_documents / (col("trusted") + cutoff.pooled_documents)
    threshold_step = col("own") + pooled_weight * greatest(
        pooled_quantile - col("own"), lit(0)
    )
    return language_stats.select(
        "lang", (exp(threshold_step * _LOG_STEP) * cutoff.margin).alias("threshold")
    )


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 5,
    cutoff: CutoffSettings = CutoffSettings(),
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Train on documents whose ``doc_id`` is in ``trusted``, :func:`score` ``docs``, and add ``threshold`` and ``kept``.

    A document is kept unless its perplexity exceeds the threshold after applying the allowance, or its text is null
    or empty. Documents that cannot be scored because their language has no trusted text in a fold are also kept;
    :func:`summarize_unscored` counts them. Each input row produces one output row, identical texts in a language get
    identical results, and a row with a null id is classified but never trusted. Empty input produces no rows, and
    other columns are not read. Long texts are scored in full and only increase the size of their block.
    """
    trusted = broadcast_if_small(checkpoint(trusted.select("doc_id")))
    scores = checkpoint(
        score(docs, train(docs.join(trusted, "doc_id", "left_semi"), order), sharding)
    )
    thresholds = broadcast_if_small(
        checkpoint(
            compute_thresholds(scores.join(trusted, "doc_id", "left_semi"), cutoff)
        )
    )
    excess_nats = expr("n_bytes * ln(perplexity / threshold)")
    is_rejected = (col("n_bytes") == 0) | (excess_nats > cutoff.allowance)
    return scores.join(thresholds, "lang", "left").select(
        *DOCUMENT_KEY,
        "lang",
        "n_bytes",
        "perplexity",
        "threshold",
        coalesce(~is_rejected, lit(True)).alias("kept"),
    )


def summarize_unscored(classifications: DataFrame) -> DataFrame:
    """Count, per ``lang``, the ``documents`` and ``n_bytes`` that :func:`classify` kept without a score or threshold."""
    unscored = classifications.where(
        "kept AND (perplexity IS NULL OR threshold IS NULL)"
    )
    return summarise(
        unscored, ["lang"], {"documents": "count(*)", "n_bytes": "sum(n_bytes)"}
    )


def drop_rejected(docs: DataFrame, classifications: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected in ``classifications`` from :func:`classify`, preserving all columns."""
    return join_sparse_results(
        docs,
        checkpoint(classifications.where("NOT kept").select(*DOCUMENT_KEY)),
        "left_anti",
    )
