"""Test domain posteriors on held-out documents and sampling rates against target token totals."""

import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.domains import fit_domain_classifier
from cohortlens.llm.mixing import DescentSettings, MixtureTargets, fit_mixture, resample
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import WORD_PATTERN
from tests.support import collect_as_map, get_physical_plan

LANGUAGES = ("en", "en", "en", "en", "fi", "fi", "el")
SOURCES = ("hot", "hot", "hot", "news", "book")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, prose(-n, 200, lang), lang)
        for n in range(20)
        for lang in ("el", "en", "fi")
    ]
    return fit_domain_classifier(
        documents(spark, [*rows, (1, None, "xx"), (2, "word", None)]), "lang"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where every tenth document is half English, giving it soft domain membership."""
    texts = [
        prose(n, 30, LANGUAGES[n % 7]) + (" " + prose(n, 30)) * (n % 10 == 0)
        for n in range(3500)
    ]
    return documents(
        spark, [(n, text, None, SOURCES[n % 5]) for n, text in enumerate(texts)]
    )


def totals(rates, weight_col):
    token_totals = Counter()
    for row in rates:
        for name, share in {**row.posteriors, row.source: 1.0}.items():
            token_totals[name] += row.tokens * row[weight_col] * share
    return token_totals


def test_posteriors_are_confident_for_monolingual_text_and_soft_otherwise(
    spark, classifier, corpus
):
    posteriors = collect_as_map(
        classifier.posteriors(corpus, ["doc_id"]), "doc_id", "posteriors"
    )
    assert classifier.domains == ["el", "en", "fi"]
    assert np.sum(list(posteriors.values()), axis=1) == pytest.approx(1)
    assert all(
        posteriors[n][classifier.domains.index(LANGUAGES[n % 7])] > 0.99
        for n in posteriors
        if n % 10
    )
    assert sum(max(posteriors[n]) < 0.9 for n in posteriors if n % 10 == 0) > 50
    (null_text_row,) = classifier.posteriors(
        documents(spark, [(1, None)]), ["doc_id"]
    ).collect()
    assert (null_text_row.tokens, null_text_row.posteriors) == (
        0,
        pytest.approx([1 / 3] * 3),
    )


def test_rates_meet_targets_with_minimum_norm_adjustment(classifier, corpus):
    targets = MixtureTargets(
        {"en": 2, "fi": 2, "el": 1, "absent": 9},
        {"hot": 2, "news": 1, "book": 1},
        tokens=120_000,
    )
    mixture = fit_mixture(corpus, classifier, targets, DescentSettings(tolerance=1e-7))
    rates = mixture.rates.collect()
    expected = {
        "en": 48_000,
        "fi": 48_000,
        "el": 24_000,
        "hot": 60_000,
        "news": 30_000,
        "book": 30_000,
    }
    assert totals(rates, "rate") == pytest.approx(expected, rel=1e-5)
    assert totals(rates, "copies") == pytest.approx(expected, rel=0.05)
    assert collect_as_map(
        mixture.totals.dropna(), "name", "expected_tokens"
    ) == pytest.approx(expected, rel=1e-5)
    assert all(abs(row.copies - row.rate) < 1 for row in rates)

    sqrt_tokens = np.sqrt([row.tokens for row in rates])
    shares = np.array(
        [
            [row.posteriors.get(name, row.source == name) for row in rates]
            for name in expected
        ]
    )
    adjustment = np.linalg.lstsq(
        shares * sqrt_tokens,
        list(expected.values()) - shares @ sqrt_tokens**2,
        rcond=1e-9,
    )[0]
    assert [row.rate for row in rates] == pytest.approx(
        1 + adjustment / sqrt_tokens, abs=1e-4
    )


def test_rates_respect_active_bounds(classifier, corpus):
    targets = MixtureTargets({"fi": 1, "el": 1}, {"hot": 1, "news": 1}, tokens=30_000)
    rates = fit_mixture(
        corpus, classifier, targets, DescentSettings(max_rate=3, tolerance=2e-4)
    ).rates.collect()
    assert (min(row.rate for row in rates), max(row.rate for row in rates) <= 3) == (
        0,
        True,
    )
    expected = {
        "en": 0,
        "fi": 15_000,
        "el": 15_000,
        "hot": 15_000,
        "news": 15_000,
        "book": 0,
    }
    assert totals(rates, "rate") == pytest.approx(expected, abs=400)


def nonnegative_least_squares(matrix, target):
    """Solve non-negative least squares with the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    free = np.zeros(matrix.shape[1], bool)
    while (
        neg_gradient := np.where(free, 0, matrix.T @ (target - matrix @ solution))
    ).max() > 1e-9:
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(solution)
            candidate[free] = np.linalg.lstsq(matrix[:, free], target)[0]
            if not (infeasible := free & (candidate <= 0)).any():
                break
            solution += (
                solution[infeasible] / (solution - candidate)[infeasible]
            ).min() * (candidate - solution)
            free &= solution > 1e-12
        solution = candidate
    return solution


def test_totals_match_dense_nnls_solver_when_targets_conflict(spark, classifier):
    """All books are English, but the targets require a high book share and a low English share."""
    rows = [
        (n, prose(n, 30, LANGUAGES[n % 7]), None, "book" if n % 7 < 2 else "web")
        for n in range(140)
    ]
    target_tokens = {"el": 1800, "en": 400, "fi": 1800, "book": 2000, "web": 2000}
    targets = MixtureTargets(
        *(dict(list(target_tokens.items())[part]) for part in (slice(3), slice(3, 5))),
        tokens=4000,
    )
    with pytest.warns(UserWarning, match="misses"):
        rates = fit_mixture(
            documents(spark, rows), classifier, targets, DescentSettings(tolerance=1e-4)
        ).rates.collect()

    tokens = np.array([row.tokens for row in rates])
    shares = np.array(
        [
            [row.posteriors.get(name, row.source == name) for row in rates]
            for name in target_tokens
        ]
    )
    whitening = np.linalg.inv(
        np.linalg.cholesky(shares * tokens @ shares.T + 0.02 * np.diag(shares @ tokens))
    )
    optimal_rates = nonnegative_least_squares(
        whitening @ (shares * tokens), whitening @ list(target_tokens.values())
    )
    assert sum(row.rate == 0 for row in rates) == 40
    assert totals(rates, "rate") == pytest.approx(
        dict(zip(target_tokens, shares * tokens @ optimal_rates)), abs=4
    )


def test_meets_targets_for_150_languages(spark):
    def make_text(language):
        return " ".join(f"{language}-{word % 7}" for word in range(40))

    docs = documents(
        spark,
        [
            (10 * n + k, make_text(n), f"l{n}")
            for n in range(150)
            for k in range(1 + n % 4)
        ],
    )
    mixture = fit_mixture(
        docs, fit_domain_classifier(docs, "lang"), MixtureTargets(smoothing=0)
    )
    domain_tokens = collect_as_map(
        mixture.totals.where("kind = 'domain'"), "name", "expected_tokens"
    )
    uniform_target = docs.count() * 40 / 150
    assert domain_tokens == pytest.approx(
        {f"l{n}": uniform_target for n in range(150)}, rel=1e-3
    )


def test_posteriors_are_unchanged_when_weights_exceed_broadcast_threshold(
    classifier, corpus, scattered, monkeypatch
):
    sample_df = corpus.where("doc_id < 50")
    expected = collect_as_map(
        classifier.posteriors(sample_df, ["doc_id"]), "doc_id", "posteriors"
    )
    monkeypatch.setattr("cohortlens.llm.domains.WEIGHT_BROADCAST_BYTES", 0)
    shuffled_df = classifier.posteriors(sample_df, ["doc_id"])
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert all(
        row.posteriors == pytest.approx(expected[row.doc_id])
        for row in shuffled_df.collect()
    )


def test_default_targets_apply_square_root_smoothing(classifier, corpus):
    totals_pdf = (
        fit_mixture(corpus, classifier).totals.orderBy("kind", "name").toPandas()
    )
    assert totals_pdf["name"].tolist() == ["el", "en", "fi", "book", "hot", "news"]
    for _, group in totals_pdf.groupby("kind"):
        sqrt_tokens = np.sqrt(group["present_tokens"])
        expected = list(sqrt_tokens / sqrt_tokens.sum() * group["present_tokens"].sum())
        assert list(group["expected_tokens"]) == pytest.approx(expected, rel=1e-3)


def test_thousands_of_equal_sources_are_all_kept(spark, classifier):
    text = prose(1, 30)
    docs = documents(spark, [(n, text, None, f"site-{n}") for n in range(4000)])
    assert [
        row.rate for row in fit_mixture(docs, classifier).rates.collect()
    ] == pytest.approx([1] * 4000, abs=0.01)


@pytest.mark.parametrize("shuffled", [False, True])
def test_applies_explicit_weights_to_thousands_of_sources(
    spark, classifier, scattered, monkeypatch, shuffled
):
    if shuffled:
        monkeypatch.setattr("cohortlens.llm.mixing.BROADCAST_BYTES", 0)
    weights = {None: 2, "": 1, **{f"site-{n}": 1 + n % 2 for n in range(2998)}}
    docs = documents(
        spark,
        [
            (n, "one two three", None, name)
            for n, name in enumerate([*weights, "unwanted"])
        ],
    )
    rates = fit_mixture(
        docs, classifier, MixtureTargets(sources=weights, tokens=13_500, smoothing=1)
    ).rates
    assert collect_as_map(rates, "source", "rate") == pytest.approx(
        {**weights, "unwanted": 0}, abs=1e-3
    )


@pytest.fixture(scope="module")
def skewed(spark):
    return documents(
        spark, [(n, "one two three", None, "hot" if n else "rare") for n in range(200)]
    )


def test_rare_source_is_upsampled_to_target_without_rate_cap(classifier, skewed):
    mixture = fit_mixture(
        skewed, classifier, MixtureTargets(sources={"hot": 9, "rare": 1}, smoothing=1)
    )
    assert collect_as_map(mixture.rates, "doc_id", "rate")[0] == pytest.approx(
        20, rel=1e-3
    )
    assert mixture.totals.where("missed").isEmpty()


def test_reports_targets_missed_due_to_max_rate(classifier, skewed):
    targets = MixtureTargets(sources={"hot": 9, "rare": 1}, smoothing=1)
    with pytest.warns(UserWarning, match="source 'rare' gets 12.0 of 60.0 tokens"):
        mixture = fit_mixture(skewed, classifier, targets, DescentSettings(max_rate=4))
    assert collect_as_map(mixture.totals, "name", "missed")["rare"]


def test_empty_texts_are_not_upsampled(spark, classifier):
    docs = documents(spark, [(1, "one two three", None, "web"), (2, "", None, "web")])
    rates = fit_mixture(docs, classifier, MixtureTargets(tokens=300, smoothing=1)).rates
    assert collect_as_map(rates, "doc_id", "rate") == pytest.approx(
        {1: 100, 2: 1}, rel=1e-3
    )


@pytest.mark.parametrize("has_examples", [True, False])
def test_resamples_edge_case_rows_intact_without_python_udfs(
    spark, classifier, has_examples
):
    rows = make_edge_case_rows() + [
        (n, prose(n, 3000, "fi"), "fi", "book") for n in range(9)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixture = fit_mixture(
        docs,
        classifier if has_examples else fit_domain_classifier(docs.limit(0), "lang"),
    )
    rates = mixture.rates.collect()
    assert sum(row.tokens for row in rates) == sum(
        len(WORD_PATTERN.findall(row[1] or "")) for row in rows
    )

    resampled_df = resample(docs, mixture)
    key_exprs = ["doc_id", "xxhash64(text)", "source"]
    copies_by_key = {tuple(row[:3]): row.copies for row in rates}
    expected = Counter(
        key
        for key in docs.selectExpr(*key_exprs).collect()
        for _ in range(copies_by_key[key])
    )
    assert (
        resampled_df.columns,
        Counter(resampled_df.selectExpr(*key_exprs).collect()),
    ) == (docs.columns, expected)
    assert not re.search(
        "Python|InArrow|Pandas|NestedLoop", get_physical_plan(resampled_df)
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureTargets(sources={"web": -1})
