"""Test quality metrics against a reference, and boosted trees for held-out accuracy and monotonic constraints."""

import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import quality_rules
from cohortlens.llm.boosting import fit_boosted_trees
from tests.llm.corpus import (
    documents,
    create_dataframe,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import WORD_PATTERN
from tests.support import collect_as_map, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(8)
        }
    )
    duplicate_lines = sum(
        count - 1 for line, count in Counter(lines).items() if WORD_PATTERN.search(line)
    )
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicate_lines,
        repeated_words,
        failed,
    )


@pytest.fixture(scope="module")
def trees(spark):
    rows = [(n, (junk if n % 4 == 0 else prose)(n, 30 + n)) for n in range(200)]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 0),
        (5, None),
        (999, 0),
    ]
    return quality_rules.fit_quality_rules(
        documents(spark, rows),
        create_dataframe(spark, labels, LABELS_SCHEMA),
        max_examples=150,
    )


@pytest.fixture(scope="module")
def noisy():
    """Generate data whose label rises with feature 0, falls with 1 except for a bump, and peaks mid-range in 2."""
    rng = np.random.default_rng(1)
    x = rng.uniform(-2, 2, (3000, 3))
    log_odds = (
        2 * x[:, 0] - 2 * x[:, 1] + 4 * (abs(x[:, 1]) < 0.2) - 3 * (abs(x[:, 2]) - 1)
    )
    return x, (log_odds + rng.logistic(size=len(x)) > 0).astype(float)


def test_metrics_match_reference_on_edge_case_rows(spark, trees):
    passage = "a b c d e f g h i "
    boundary_texts = [
        passage * 2 + prose(1, 42),
        passage * 2 + prose(1, 41),
        prose(2, 19),
        prose(2, 20),
        "x " * 8,
        "x " * 9,
    ]
    rows = [*enumerate([*boundary_texts, junk(1), "#*$%&|<>é"]), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    evaluated_df = quality_rules.evaluate_quality(docs, trees)
    actual = evaluated_df.select(
        "doc_id", *quality_rules.BASE_STATISTICS, "base_failed"
    ).collect()
    assert Counter(actual) == Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text, *_ in rows
    )
    assert [reference_quality_metrics(text)[-1] for text in boundary_texts[:4]] == [
        False,
        True,
        True,
        False,
    ]
    assert evaluated_df.filter("kept AND base_failed").isEmpty()

    filtered_df = quality_rules.filter_by_quality(docs, trees)
    assert filtered_df.columns == docs.columns
    assert Counter(filtered_df.select("doc_id").collect()) == Counter(
        evaluated_df.filter("kept").select("doc_id").collect()
    )


def test_rejects_unseen_junk_and_keeps_unseen_prose(spark, trees):
    rows = [
        (n, (junk if n % 2 else prose)(n, 25 + 3 * (n - 500))) for n in range(500, 700)
    ]
    kept_by_id = collect_as_map(
        quality_rules.evaluate_quality(documents(spark, rows), trees), "doc_id", "kept"
    )
    assert kept_by_id == {n: n % 2 == 0 for n, _ in rows}


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_only_base_rules_reject_without_negative_examples(spark, labels):
    docs = documents(spark, [(1, prose(1)), (2, junk(2)), (3, "short")])
    trees = quality_rules.fit_quality_rules(
        docs, create_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert collect_as_map(
        quality_rules.evaluate_quality(docs, trees), "doc_id", "kept"
    ) == {1: True, 2: True, 3: False}


def test_filter_evaluates_udf_once_without_shuffle(spark, trees):
    plan = get_physical_plan(
        quality_rules.filter_by_quality(
            spark.range(3).selectExpr("string(id) AS text"), trees
        )
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_monotonic_constraints_hold_with_little_accuracy_loss(noisy):
    x, y = noisy
    unconstrained, constrained = (
        fit_boosted_trees(x[:2000], y[:2000], directions)
        for directions in ([0, 0, 0], [1, -1, 0])
    )
    assert np.mean((constrained.probability(x[2000:]) > 0.5) == y[2000:]) > 0.82

    def compute_deltas(model, feature):
        grid = np.repeat(x[:40], 200, axis=0)
        grid[:, feature] = np.tile(np.linspace(-3, 3, 200), 40)
        return np.diff(model.log_odds(grid).reshape(40, 200))

    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(constrained, 2).min() < 0 < compute_deltas(constrained, 2).max()
    )
    assert compute_deltas(unconstrained, 1).max() > 0.5


def test_vectorized_scoring_matches_recursive_traversal(noisy):
    model = fit_boosted_trees(*noisy, [1, -1, 0])

    def traverse(node, row):
        if model.left[node] == node:
            return model.value[node]
        return traverse(
            model.left[node] + (row[model.feature[node]] > model.threshold[node]), row
        )

    rows = noisy[0][:50]
    expected = [
        model.bias + sum(traverse(root, row) for root in model.roots) for row in rows
    ]
    assert model.log_odds(rows) == pytest.approx(expected)
