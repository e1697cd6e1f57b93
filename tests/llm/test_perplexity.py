"""Test the sharded model against a pure-Python Kneser-Ney reference, and the classifier on unseen documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.llm import kneser_ney, perplexity
from tests.llm.corpus import (
    documents,
    create_dataframe,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_as_map, get_physical_plan


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self.estimate(Counter(counts.values()))
            for n, counts in self.counts.items()
        }
        self.followers = defaultdict(list)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)

    @staticmethod
    def estimate(count_of_counts):
        if all(count_of_counts[k] for k in (1, 2, 3, 4)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1.0, 1.5]

    def grams(self, text):
        symbols = ["start"] * (self.order - 1) + list(text.encode()) + ["end"]
        return [
            tuple(symbols[start : start + self.order])
            for start in range(len(symbols) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        follower_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        count = self.counts[len(ngram)][ngram]
        if not follower_counts:
            return lower_order_prob
        discount_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in follower_counts
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(follower_counts)

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


@pytest.mark.parametrize(
    ("order", "sharding"), [(1, (10**6, 10**6)), (5, (900, 400)), (7, (10**6, 10**6))]
)
def test_perplexities_match_out_of_fold_reference_model(
    spark, scattered, order, sharding
):
    train_df = documents(
        spark,
        [(n, prose(n, 90, lang), lang) for n in range(14) for lang in ("en", "el")],
    )
    eval_rows = [
        (n, (junk if n % 5 == 0 else prose)(n, 100, lang), lang)
        for n in range(90)
        for lang in ("en", "el")
    ]
    docs = documents(spark, [*eval_rows, (500, "🙂\x00"), (501, "a")])
    fold_rows = [
        df.selectExpr("doc_id", "lang", "text", "xxhash64(text) & 1").collect()
        for df in (train_df, docs)
    ]
    models = {
        (lang, fold): ReferenceNgramModel(
            [
                row.text
                for row in fold_rows[0]
                if (row.lang, row[3]) == (lang, 1 - fold)
            ],
            order,
        )
        for lang in ("en", "el")
        for fold in (0, 1)
    }
    actual = perplexity.score(
        docs, perplexity.train(train_df, order), perplexity.ShardingSettings(*sharding)
    ).collect()
    expected = {
        (doc_id, lang): models[lang, fold].perplexity(text)
        for doc_id, lang, text, fold in fold_rows[1]
    }
    assert len(actual) == len(expected)
    assert {(row.doc_id, row.lang): row.perplexity for row in actual} == pytest.approx(
        expected, rel=1e-6
    )


def test_probabilities_sum_to_one_for_any_context(spark):
    texts = create_dataframe(
        spark,
        [("en", 0, prose(n)) for n in range(20)],
        "lang string, fold int, text string",
    )
    model = kneser_ney.estimate(texts, 4).toArrow()
    for context in (b"tio", b"g. ", b"?th", b"???", b"\xfe\xfe\xfe"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert kneser_ney.ngram_probabilities(model, ngrams, 4).sum() == pytest.approx(
            1
        )


def test_text_is_shuffled_once(spark, tmp_path):
    documents(spark, [(n, prose(n)) for n in range(10)]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    scores_df = perplexity.score(docs, perplexity.train(docs, 3))
    scores_df.collect()
    assert (
        get_physical_plan(scores_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


def test_thresholds_use_per_language_quantiles(spark):
    scores = [("en", float(n)) for n in range(1, 101)] + [("fi", 3.0)] * 5
    scores += [("el", 2.0), ("en", None), ("en", math.inf)]
    scores_df = create_dataframe(spark, scores, "lang string, perplexity double")
    unpooled = perplexity.compute_thresholds(
        scores_df, perplexity.CutoffSettings(quantile=0.9, margin=2, pooled_documents=0)
    )
    assert collect_as_map(unpooled, "lang", "threshold") == pytest.approx(
        {"en": 180, "fi": 6, "el": 4}, rel=0.0011
    )

    # Ratio of the quantile to the geometric mean perplexity, pooled across all languages.
    pooled_ratio = 90 / math.factorial(100) ** 0.01
    pooled = perplexity.compute_thresholds(
        scores_df, perplexity.CutoffSettings(quantile=0.9, margin=2, pooled_documents=5)
    )
    expected = {
        "en": 180,
        "fi": 6 * pooled_ratio ** (5 / 10),
        "el": 4 * pooled_ratio ** (5 / 6),
    }
    assert collect_as_map(pooled, "lang", "threshold") == pytest.approx(
        expected, rel=0.002
    )


def test_filters_language_with_only_four_trusted_documents(spark):
    good_rows = [
        (n, prose(n, 150, "fi" if n % 2 else "en"), "fi" if n % 2 else "en")
        for n in range(120)
    ]
    bad_rows = [(500 + n, junk(n, lang="fi"), "fi") for n in range(30)]
    trusted_ids = create_dataframe(
        spark, zip([*range(0, 120, 2), 1, 3, 5, 7]), "doc_id bigint"
    )
    kept_by_id = collect_as_map(
        perplexity.classify(documents(spark, good_rows + bad_rows), trusted_ids),
        "doc_id",
        "kept",
    )
    assert kept_by_id == {doc_id: doc_id < 500 for doc_id, *_ in good_rows + bad_rows}


def test_drops_junk_and_wrong_language_but_keeps_prose_and_unscored_documents(spark):
    good_rows = [
        (n, prose(n, 2 + n % 150, ("en", "fi")[n % 2]), ("en", "fi")[n % 2])
        for n in range(400)
    ]
    bad_rows = [(500 + n, junk(n)) for n in range(30)] + [
        (600, prose(1, lang="fi"), "en")
    ]
    rows = [*good_rows, *bad_rows, (700, junk(1), "unknown"), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    trusted_ids = create_dataframe(
        spark, zip([*range(200), 7, None, 1000]), "doc_id bigint"
    )

    classified_df = perplexity.classify(docs, trusted_ids)
    results = classified_df.collect()
    verdicts = {row.doc_id: (row.perplexity, row.kept) for row in results}
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    assert all(verdicts[row[0]][1] for row in good_rows) and not any(
        verdicts[row[0]][1] for row in bad_rows
    )
    assert verdicts[700] == (None, True)
    assert verdicts[1000] == verdicts[1001] == (math.inf, False)

    assert collect_as_map(
        perplexity.summarize_unscored(classified_df), "lang", "documents"
    ) == {"unknown": 1, "": 2}

    filtered_df = perplexity.drop_rejected(docs, classified_df)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in results if row.kept
    )
