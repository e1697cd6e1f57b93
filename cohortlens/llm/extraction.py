"""Extract a page's main text as its maximum-scoring subsequence of tokens (Pasternack and Roth, 2009).

Feature weights learned from labelled pages give each token's log-odds of being in the main text. Words score the
positive part of the log-odds and tags the negative part, so less likely tags incur a larger penalty. One linear scan
finds the contiguous region with the highest sum. Because the region has no gaps, a second set of weights detects
insets, such as embedded adverts and forms. Tags and names affect the result only through their learned weights.

Training counts the distinct feature sets in a bounded sample. Extraction is a single pass without a shuffle.
"""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit

from cohortlens.execution import checkpoint
from cohortlens.llm.batches import Batches, map_batches, slice_batches
from cohortlens.llm.logistic import fit_logistic
from cohortlens.llm.page_features import Features, Page
from cohortlens.llm.page_layouts import MAIN_WORD, layout
from cohortlens.llm.rows import sanitize_utf8, labelled_sample

MAX_EXAMPLES = 5000
NUM_SYNTHETIC_LAYOUTS = 2500

# Maximum number of distinct feature sets used for fitting. The most frequent are kept.
MAX_PATTERNS = 200_000

# How closely softplus approximates max(x, 0). A softer curve lets a long, unlikely block outweigh its tags.
_SHARPNESS = 3

# A region that scores less than a single word at even odds is treated as empty.
MIN_SCORE = math.log(2) / _SHARPNESS

_RIDGE_PENALTY = 0.3
# Corpus pages are upweighted to twice the total weight of the synthetic pages. This caps the weight per page.
_MAX_EMPHASIS = 25
# A block that does not match the label is retried with one element removed at a time. This caps the attempts.
_MAX_INSET_CANDIDATES = 16
_COUNT_COLUMNS = ("seen", "in_region", "seen_in_region", "inset")
_COUNT_SCHEMA = "pattern string, " + ", ".join(
    f"{name} double" for name in _COUNT_COLUMNS
)


def _softplus(logits: np.ndarray) -> np.ndarray:
    """Return a smooth, strictly positive approximation of max(logits, 0)."""
    return np.logaddexp(0, _SHARPNESS * logits) / _SHARPNESS


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature log-odds that a token is in the main text ``region``, and that it is an ``inset`` within it."""

    region: Mapping[str, float]
    inset: Mapping[str, float]

    def scores(self, page: Page) -> list[float]:
        """Return each token's score: positive for a text run and negative for a tag."""
        logits = np.array(
            [
                sum(map(self.region.get, features, repeat(0.0)))
                for features in page.features
            ],
            float,
        )
        is_tag = [bool(token.tag) for token in page.tokens]
        return np.where(
            is_tag, -_softplus(-logits), _softplus(logits) * page.sizes
        ).tolist()

    def is_inset(self, features: Features) -> bool:
        return sum(map(self.inset.get, features, repeat(0.0))) > 0


def find_best_region(scores: Iterable[float]) -> tuple[range, float]:
    """Return the range and sum of the earliest maximum-sum subarray (Kadane's algorithm)."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, position + 1)
            best_sum = running_sum
    return best_region, best_sum


def main_text(page: Page, weights: TokenWeights) -> str:
    """Return the full text of every block that overlaps the best region, excluding insets."""
    region, score = find_best_region(weights.scores(page))
    main_blocks = set(
        page.blocks[region.start : region.stop] if score >= MIN_SCORE else ()
    )
    parts = defaultdict(list)
    for token, block, size, features in zip(
        page.tokens, page.blocks, page.sizes, page.features
    ):
        if block in main_blocks and not (size and weights.is_inset(features)):
            parts[block].append(token.text)
    return "\n\n".join(
        filter(None, (" ".join("".join(texts).split()) for texts in parts.values()))
    )


def find_labelled_runs(page: Page, text: str) -> list[int]:
    """Return the positions of runs matching the labelled ``text``, as whole blocks or blocks minus one element."""
    label_blocks = {"".join(block.split()) for block in text.split("\n\n")}
    matches = []
    runs = (position for position, size in enumerate(page.sizes) if size)
    for block in (list(group) for _, group in groupby(runs, page.blocks.__getitem__)):
        for inset in [
            None,
            *dict.fromkeys(page.tokens[position].element for position in block),
        ][:_MAX_INSET_CANDIDATES]:
            remaining = [
                position
                for position in block
                if page.tokens[position].element is not inset
            ]
            if (
                "".join(
                    "".join(
                        page.tokens[position].text for position in remaining
                    ).split()
                )
                in label_blocks
            ):
                matches += remaining
                break
    return matches


def find_article_runs(page: Page) -> list[int]:
    """Return the positions of runs in an article element that holds most of the text, or is the only one and titled."""
    articles = dict.fromkeys(
        token.element
        for token in page.tokens
        if token.tag == token.element.name == "article"
    )
    selected = {
        article
        for article in articles
        if page.is_large(article) or (len(articles) == 1 and page.is_titled(article))
    }
    tag_positions = [
        i
        for i, token in enumerate(page.tokens)
        if token.tag == "article" and token.element in selected
    ]
    return (
        [
            position
            for position in range(tag_positions[0], tag_positions[-1])
            if page.sizes[position]
        ]
        if tag_positions
        else []
    )


def _count_patterns(examples: Iterable[tuple[Page, Sequence[int], bool]]) -> Batches:
    """Aggregate feature set counts over (page, main run positions, whether runs in between are known insets)."""
    counts = defaultdict(lambda: [0.0] * len(_COUNT_COLUMNS))
    for page, runs, has_inset_labels in examples:
        region = range(page.blocks[runs[0]], page.blocks[runs[-1]] + 1) if runs else ()
        main_runs = set(runs)
        for position, (features, block, size) in enumerate(
            zip(page.features, page.blocks, page.sizes)
        ):
            if features:
                # Words in a run share one label and are not independent examples, so weight them sublinearly.
                pattern_counts = counts[features]
                weight = math.isqrt(size) + 1
                pattern_counts[0] += weight
                pattern_counts[1] += weight * (block in region)
                if has_inset_labels and size and block in region:
                    pattern_counts[2] += weight
                    pattern_counts[3] += weight * (position not in main_runs)
    if counts:
        yield pa.record_batch(
            [list(map("\n".join, counts)), *map(list, zip(*counts.values()))],
            ["pattern", *_COUNT_COLUMNS],
        )


def _synthetic_examples(batches: Batches) -> Iterator[tuple[Page, list[int], bool]]:
    for page in (
        Page(layout(layout_id))
        for batch in batches
        for layout_id in batch["id"].to_pylist()
    ):
        yield page, [
            position
            for position, token in enumerate(page.tokens)
            if MAIN_WORD in token.text
        ], True


def _corpus_examples(batches: Batches) -> Iterator[tuple[Page, list[int], bool]]:
    for batch in slice_batches(batches, "html"):
        for page, text in zip(
            map(Page, batch["html"].to_pylist()), batch["main_text"].to_pylist()
        ):
            if (
                runs := (
                    find_article_runs(page)
                    if text is None
                    else find_labelled_runs(page, text)
                )
            ) or text == "":
                yield page, runs, text is not None


def fit_token_weights(
    pages: DataFrame,
    label: str | None = None,
    max_examples: int = MAX_EXAMPLES,
    layouts: int = NUM_SYNTHETIC_LAYOUTS,
) -> TokenWeights:
    """Fit weights on up to ``max_examples`` labelled pages, sampled by ``page_id`` hash, and synthetic ``layouts``.

    The ``label`` column holds a page's known main text. An unlabelled page falls back to its article element if that
    clearly holds the main content, but is then not used to fit inset weights. Warns if no page has a label.
    """
    label_expr = sanitize_utf8(label) if label else lit(None)
    examples = pages.select(
        "page_id", sanitize_utf8("html"), label_expr.cast("string").alias("main_text")
    )
    labelled_ids = checkpoint(
        examples.filter("main_text IS NOT NULL OR html RLIKE '(?i)<article'").select(
            "page_id"
        )
    )
    sample = labelled_sample(examples, labelled_ids, "page_id", max_examples)
    corpus = map_batches(
        sample,
        lambda batches: _count_patterns(_corpus_examples(batches)),
        _COUNT_SCHEMA,
    )
    synthetic = map_batches(
        pages.sparkSession.range(layouts),
        lambda ids: _count_patterns(_synthetic_examples(ids)),
        _COUNT_SCHEMA,
    )
    corpus_weight = min(
        max(2 * layouts / max(min(labelled_ids.count(), max_examples), 1), 1),
        _MAX_EMPHASIS,
    )
    corpus = corpus.withColumns(
        {
            **{name: col(name) * round(corpus_weight) for name in _COUNT_COLUMNS},
            "own": lit(1),
        }
    )
    grouped = corpus.union(synthetic.withColumn("own", lit(0))).groupBy("pattern")
    totals = grouped.agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "own"))
    )
    table = totals.orderBy(desc("seen"), "pattern").limit(MAX_PATTERNS).toArrow()
    if not table["own"].to_numpy().any():
        warnings.warn(
            "No page is labelled, so the weights come from the drawn layouts alone.",
            stacklevel=2,
        )

    def fit(positive_col: str, total_col: str) -> dict[str, float]:
        rows = table.filter(table[total_col].to_numpy() > 0)
        patterns = [pattern.split("\n") for pattern in rows["pattern"].to_pylist()]
        return fit_logistic(
            patterns,
            rows[positive_col].to_numpy(),
            rows[total_col].to_numpy(),
            _RIDGE_PENALTY,
        )

    return TokenWeights(fit("in_region", "seen"), fit("inset", "seen_in_region"))


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and its ``n_chars`` for each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed and joined by
    a blank line. A null page, or one without main text, yields an empty string, and ties go to the first region.
    Pages are processed independently, in time and memory linear in their length, so ids and URLs may be null or
    duplicated. Empty input returns no rows, and other columns are not read.
    """

    def extract(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            texts = [
                main_text(Page(markup), weights) for markup in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    sanitized = pages.select("page_id", "url", sanitize_utf8("html"))
    extracted = map_batches(
        sanitized, extract, sanitized.withColumnRenamed("html", "text").schema
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
