"""Document quality filtering with two heuristic rules and boosted trees trained on labelled documents' statistics.

Monotonic constraints ensure that more symbols, capitalization or repetition never raise a document's score, even
far outside the training distribution. Evaluation takes one pass over the texts, without a shuffle.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from cohortlens.llm.batches import (
    Batches,
    map_batches,
    ship_library,
    slice_batches,
    text_bytes,
)
from cohortlens.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from cohortlens.llm.rows import labelled_sample

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
MAX_EXAMPLES = 20_000

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (
    *BASE_STATISTICS,
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
)

# Ratio features as (numerator, denominator, monotonic constraint on the quality score). 0 means unconstrained.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_digits", "word_chars", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
    ("n_stutters", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
)

_SYMBOLS = b"#*$%&|<>"
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then compared exactly."""
    hashes = np.fromiter(
        map(
            hash, zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))
        ),
        np.int64,
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    first_seen = {}
    repeat_mask = np.zeros(len(hashes))
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_seen.setdefault(
            b" ".join(words[start : start + WINDOW_WORDS]), start
        )
        if first_start != start:
            repeat_mask[first_start] = repeat_mask[start] = 1
    return np.count_nonzero(np.convolve(repeat_mask, np.ones(WINDOW_WORDS)))


def _measure(text: bytes) -> dict[str, int]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    frequencies = Counter(words)
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_occurrences(_NON_WORD_BYTES),
        "n_symbols": count_occurrences(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_capitals": count_occurrences(string.ascii_uppercase.encode()),
        "n_digits": count_occurrences(string.digits.encode()),
        "n_exclamations": text.count(b"!"),
        "n_distinct_words": len(frequencies),
        "n_top_word": max(frequencies.values(), default=0),
        "n_stutters": sum(map(operator.eq, words, words[1:])),
    }


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    doc_stats = list(map(_measure, text_bytes(texts)))
    return {
        name: np.array([stats[name] for stats in doc_stats], np.int64)
        for name in STATISTICS
    }


def _features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[num] / np.maximum(statistics[denom], 1)
            for num, denom, _ in FEATURES
        ]
    )


def _evaluate_texts(
    texts: pa.Array, model: BoostedTrees, min_probability: float
) -> dict[str, np.ndarray]:
    statistics = _compute_statistics(texts)
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    probability = model.probability(_features(statistics))
    keep_mask = ~base_failed & (probability >= min_probability)
    return {
        **statistics,
        "base_failed": base_failed,
        "kept": keep_mask,
        "probability": probability,
    }


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train boosted trees to predict ``quality`` (1 is good) from ``docs`` joined to ``labels`` on ``doc_id``.

    Statistics for at most ``max_examples`` documents are collected to the driver. Null labels are ignored. If no
    document is labelled, the model accepts everything.
    """

    def compute_batch_statistics(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"good": batch["good"], **_compute_statistics(batch["text"])}
            )

    binary_labels = labels.selectExpr("doc_id", "double(quality = 1) AS good")
    examples = labelled_sample(
        docs.select("doc_id", "text"), binary_labels, "doc_id", max_examples
    )
    stats_df = map_batches(
        examples, compute_batch_statistics, f"good double, {_STATISTICS_SCHEMA}"
    )
    table = stats_df.orderBy(xxhash64(*stats_df.columns)).limit(max_examples).toArrow()
    features = _features({name: table[name].to_numpy() for name in STATISTICS})
    return fit_boosted_trees(
        features,
        table["good"].to_numpy(),
        [direction for *_, direction in FEATURES],
        settings,
    )


def evaluate_quality(
    docs: DataFrame, model: BoostedTrees, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text ``STATISTICS``, ``base_failed``, ``kept`` and ``probability`` for each row.

    Words are split on ASCII whitespace, and null text has none. ``base_failed`` means fewer than 20 words, or over 30%
    of words in repeated 8-grams. A document is kept if it passes those rules and its predicted probability of being
    good is at least ``min_probability``. Rows are evaluated independently, so ids may be null or duplicated. Empty
    input returns no rows, and other columns are not read. Text is never truncated; memory is linear in its length.
    """

    def evaluate_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_evaluate_texts(batch["text"], model, min_probability),
                }
            )

    schema = f"doc_id bigint, {_STATISTICS_SCHEMA}, base_failed boolean, kept boolean, probability double"
    return map_batches(
        docs.select(col("doc_id").cast("bigint"), "text"), evaluate_batches, schema
    )


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""

    @arrow_udf("boolean")
    def passes_quality(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    _evaluate_texts(batch["text"], model, min_probability)["kept"]
                    for batch in batches
                ]
            )
        )

    ship_library(docs.sparkSession)
    return docs.filter(passes_quality("text"))
