"""Production configuration and curation pipeline stages for a directory of corpus tables.

Each stage takes the session, the previous stage's output, and the source directory containing the labels. All stages
except packing return complete input rows, preserving extra columns regardless of name. Empty input produces empty
output, and text is never truncated. Stages that produce diagnostics accept a ``report`` callback.
"""

from __future__ import annotations

import inspect
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import ensure_parallelism
from cohortlens.llm import mixing, packing, perplexity, quality_rules, simhash
from cohortlens.llm.boosting import BoostedTrees
from cohortlens.llm.domains import fit_domain_classifier
from cohortlens.llm.rows import labelled_sample
from cohortlens.llm.tables import read_corpus_table, read_trusted_ids
from cohortlens.llm.tokens import resolve_tokenizer_path
from cohortlens.sources.release import publish
from cohortlens.sources.tables import Source

Stage = Callable[[SparkSession, DataFrame, Source], DataFrame]

# Called with the name and contents of a small report table.
ReportCallback = Callable[[str, DataFrame], None]

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2

# Maximum number of labelled documents used to train the domain classifier.
DOMAIN_EXAMPLES = 10_000

URL_RULE_SCHEMA = "verdict string, host string, path string"
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def fit_quality_model(spark: SparkSession, source: Source) -> BoostedTrees:
    """Train the quality model on the labelled source documents, including bad ones that a filter has since removed."""
    documents = ensure_parallelism(read_corpus_table(spark, source, "documents"))
    return quality_rules.fit_quality_rules(
        documents, read_corpus_table(spark, source, "labels")
    )


def fit_language_mixture(
    spark: SparkSession,
    docs: DataFrame,
    source: Source,
    targets: mixing.MixtureTargets = mixing.MixtureTargets(),
    max_examples: int = DOMAIN_EXAMPLES,
    descent: mixing.DescentSettings = mixing.DescentSettings(),
) -> mixing.Mixture:
    """Fit sampling rates for ``docs``, with language domains learned from the source documents labelled good."""
    documents = read_corpus_table(spark, source, "documents")
    examples = labelled_sample(
        documents, read_trusted_ids(spark, source), "doc_id", max_examples
    )
    return mixing.fit_mixture(
        docs, fit_domain_classifier(examples, "lang"), targets, descent
    )


def build_training_chunks(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and split the token ids into chunks of power-of-two length."""
    return packing.decompose_documents(
        ensure_parallelism(docs),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers),
        PACKING_END_ID,
    )


def filter_by_perplexity(
    spark: SparkSession,
    docs: DataFrame,
    source: Source,
    report: ReportCallback | None = None,
) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on the trusted documents.

    Null and empty texts are dropped, null is a separate language, and duplicate rows get the same result. Documents
    in languages without a model are kept, counted in a warning, and reported in ``unjudged_languages``.
    """
    docs = ensure_parallelism(docs)
    results = perplexity.classify(docs, read_trusted_ids(spark, source))
    unscored_summary = perplexity.summarize_unscored(results)
    n_languages, n_documents = unscored_summary.selectExpr(
        "count(*)", "sum(documents)"
    ).first()
    if n_languages:
        warnings.warn(
            f"{n_documents} documents in {n_languages} languages lack trusted text, and stay.",
            stacklevel=2,
        )
    if report:
        report("unjudged_languages", unscored_summary)
    return perplexity.drop_rejected(docs, results)


def filter_by_rules(spark: SparkSession, docs: DataFrame, source: Source) -> DataFrame:
    """Drop documents that fail the heuristic or learned quality rules.

    Only the text is evaluated, so duplicate rows get the same result. Null and empty texts fail the minimum word count.
    """
    return quality_rules.filter_by_quality(
        ensure_parallelism(docs), fit_quality_model(spark, source)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, source: Source) -> DataFrame:
    """Keep one document per SimHash cluster, using three-word shingles and a maximum Hamming distance of two.

    Keeps a single copy of the row with the smallest id (nulls last). Texts without words form one cluster.
    """
    return simhash.drop_near_duplicates(ensure_parallelism(docs))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    source: Source,
    descent: mixing.DescentSettings = mixing.DescentSettings(),
    report: ReportCallback | None = None,
) -> DataFrame:
    """Upsample and downsample documents so that languages and sources reach their target token shares.

    Null is a separate source, null and empty texts are never upsampled, and duplicate rows get the same copy count.
    ``mixture_totals`` reports the target and actual totals for each language and source.
    """
    mixture = fit_language_mixture(spark, docs, source, descent=descent)
    if report:
        report("mixture_totals", mixture.totals)
    return mixing.resample(docs, mixture)


def pack(spark: SparkSession, docs: DataFrame, source: Source) -> DataFrame:
    """Convert each row into training sequences of power-of-two length, with their token ids.

    Null or empty text yields only the end token. Duplicate rows are encoded once and distinguished by ``copy``.
    """
    distinct_docs = packing.count_copies(ensure_parallelism(docs))
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER)
    return packing.bucket_in_place(
        packing.decompose_documents(
            distinct_docs, tokenizer, PACKING_END_ID, keep=["text_hash", "copies"]
        )
    )


def run_stages(
    spark: SparkSession,
    source: Source,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
    **settings,
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the same release as Parquet for the next stage to read.

    Each stage receives the ``settings`` that its signature accepts. Its reports are also written to the release.
    """
    docs = read_corpus_table(spark, source, "documents")
    with publish(spark, output) as release:
        all_kwargs = {"report": release.write, **settings}
        for name, stage in stages:
            stage_kwargs = {
                key: value
                for key, value in all_kwargs.items()
                if key in inspect.signature(stage).parameters
            }
            docs = release.store(name, stage(spark, docs, source, **stage_kwargs))
    return docs
