"""Entry points that run each corpus operator on a full table with the production configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from cohortlens.execution import new_scratch_path, ensure_parallelism
from cohortlens.functions.literals import from_records
from cohortlens.llm import (
    extraction,
    mixing,
    packing,
    perplexity,
    quality_rules,
    recipe,
    sharding,
    simhash,
)
from cohortlens.llm.embedding_dedup import find_near_duplicate_vectors
from cohortlens.llm.licenses import scan_licenses
from cohortlens.llm.manifest import open_manifest, write_manifest
from cohortlens.llm.prefix_trie import build_trie
from cohortlens.llm.tables import read_corpus_table, read_trusted_ids
from cohortlens.llm.token_store import write_token_store
from cohortlens.llm.tokens import resolve_tokenizer_path
from cohortlens.llm.url_filter import classify_urls
from cohortlens.sources.release import publish
from cohortlens.sources.tables import Source


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, source, "documents"))


def simhash_near_duplicates(
    spark: SparkSession, source: Source, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        _read_documents(spark, source),
        shingle_words,
        simhash.SimHashConfig(max_distance),
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def mixing_rates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    languages: Mapping[str, float] | None = None,
    sources: Mapping[str, float] | None = None,
    tokens: float | None = None,
    max_rate: float | None = None,
    max_steps: int = mixing.DescentSettings.max_steps,
) -> DataFrame:
    """Compute each document's sampling rate and copy count to meet the target language and source weights.

    If ``output`` is set, publish the ``rates`` there along with ``totals``, which compares the results to the targets.
    """
    documents = read_corpus_table(spark, source, "documents")
    targets = mixing.MixtureTargets(languages, sources, tokens)
    descent = mixing.DescentSettings(max_rate, max_steps=max_steps)
    mixture = recipe.fit_language_mixture(
        spark, documents, source, targets, descent=descent
    )
    rates = mixture.rates.drop("text_hash")
    if not output:
        return rates
    with publish(spark, output) as release:
        release.write("totals", mixture.totals)
        return release.store("rates", rates)


def quality_rule_verdicts(
    spark: SparkSession, source: Source, min_probability: float = 0.5
) -> DataFrame:
    """Compute each document's text statistics and evaluate it with the heuristic rules and boosted trees."""
    model = recipe.fit_quality_model(spark, source)
    scored_df = quality_rules.evaluate_quality(
        _read_documents(spark, source), model, min_probability
    )
    return scored_df.select(
        "doc_id", *quality_rules.BASE_STATISTICS, "base_failed", "kept", "probability"
    )


def packed_sequences(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Split each document into sequences of power-of-two length and assign sequence ids by bucket.

    If ``output`` is set, also write the layout and the token ids there.
    """
    chunks = recipe.build_training_chunks(
        read_corpus_table(spark, source, "documents"), tokenizers
    )
    layout = (
        packing.write_buckets(chunks, output).layout
        if output
        else packing.bucket_sequences(chunks)
    )
    return layout.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def file_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Detect the license of each row in ``files``, falling back to the nearest parent directory with a license file."""
    return scan_licenses(ensure_parallelism(read_corpus_table(spark, source, "files")))


def document_licenses(
    spark: SparkSession, source: Source, path: str = "concat_ws('/', source, doc_id)"
) -> DataFrame:
    """Detect each document's own or inherited license. ``path`` is a SQL expression for its file path."""
    return scan_licenses(_read_documents(spark, source).withColumn("path", expr(path)))


def token_store_digest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Store all documents as grammar-compressed token ids, then read back each one's offset and checksum."""
    tokenizer = resolve_tokenizer_path(recipe.STORE_TOKENIZER, tokenizers)
    output = output or new_scratch_path(spark, "tokens")
    store = write_token_store(
        read_corpus_table(spark, source, "documents"),
        output,
        tokenizer,
        recipe.STORE_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession,
    source: Source,
    rules: str | None = None,
    default: str = "allow",
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. ``rules`` is an optional Parquet table path."""
    rules_df = (
        spark.read.parquet(rules)
        if rules
        else from_records(spark, recipe.URL_RULES, recipe.URL_RULE_SCHEMA)
    )
    return classify_urls(read_corpus_table(spark, source, "pages"), rules_df, default)


def page_main_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that mark up their main content."""
    pages = ensure_parallelism(read_corpus_table(spark, source, "pages"))
    return extraction.extract_main_text(pages, extraction.fit_token_weights(pages))


def perplexity_verdicts(
    spark: SparkSession, source: Source, order: int = 5
) -> DataFrame:
    """Classify each document by its perplexity under a Kneser-Ney model of its language's trusted documents."""
    return perplexity.classify(
        _read_documents(spark, source), read_trusted_ids(spark, source), order
    ).drop("text_hash")


def embedding_near_duplicates(
    spark: SparkSession, source: Source, threshold: float = 0.9
) -> DataFrame:
    """Return each vector's near-duplicate count by cosine similarity and the smallest id in its connected component."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, source, "embeddings"), threshold
    )


def byte_balanced_shards(
    spark: SparkSession, source: Source, output: str | None = None, shards: int = 16
) -> DataFrame:
    """Partition documents into byte-balanced shards and return each document's position and post-shuffle checksum.

    If ``output`` is set, also write the shards there.
    """
    sharded_df = sharding.shard(read_corpus_table(spark, source, "documents"), shards)
    return (
        sharding.write_shards(sharded_df, output) if output else sharded_df
    ).selectExpr(
        "doc_id",
        f"{sharding.SortSpec().size} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        *("shard", "slot", "int(NULL) AS grown_shard"),
    )


def conversation_prefixes(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct conversation prefix with its conversations and the bytes that prefix sharing would save."""
    return build_trie(read_corpus_table(spark, source, "conversations")).nodes(
        fingerprint_ends=True
    )


def manifest_proofs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Return each document's Merkle proof and whether the document still matches the manifest.

    ``manifest`` is the ``output`` path of an earlier run. If omitted, a manifest of these documents is written first.
    """
    documents = read_corpus_table(spark, source, "documents")
    if manifest:
        return open_manifest(spark, manifest).verify(documents)
    return write_manifest(
        documents, output or new_scratch_path(spark, "manifest")
    ).verify(documents)
