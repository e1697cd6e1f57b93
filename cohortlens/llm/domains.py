"""A naive Bayes classifier of a document's domain, over hashed words, in DataFrame operations alone."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    when,
)

from cohortlens.execution import checkpoint
from cohortlens.operators.rollup import summarise

NUM_BUCKETS = 2**16

# The weights do not grow with the corpus, and spare a shuffle of all its words. This is room for 500 domains.
WEIGHT_BROADCAST_BYTES = 256 * 2**20

# The share of each domain's word distribution that is taken from all domains together.
SMOOTHING = 0.1


def _hash_words(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per word with its ``bucket``. Every text gives at least one row; where it is no word, that is null."""
    words = df.selectExpr(*keep, r"explode_outer(split(text, r'\s+')) AS word")
    return words.selectExpr(
        *keep, f"IF(word != '', xxhash64(word) & {NUM_BUCKETS - 1}, NULL) AS bucket"
    )


@dataclass(frozen=True)
class DomainClassifier:
    """``weights`` has a row for each word bucket seen in training, with its log-likelihood ``w<k>`` in domain k."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame

    def posteriors(self, docs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Per value of ``keys``: its ``tokens``, counted as words, and its ``posteriors`` in the order of ``domains``.

        Words are far from independent, so their evidence is divided by the root of their number. That leaves short
        and mixed texts with soft memberships. A text without known words gets the priors. The words of a text are
        summed in the task that reads it, and only the sums are shuffled. With more weights than can be broadcast, the
        words are shuffled to them instead.
        """
        slots = range(len(self.domains))
        fits = 8 * (len(self.domains) + 2) * NUM_BUCKETS <= WEIGHT_BROADCAST_BYTES
        weights = self.weights.hint("broadcast" if fits else "rebalance")
        weighted = _hash_words(docs, keys).join(weights, "bucket", "left")
        summed = summarise(
            weighted,
            keys,
            {"tokens": "count(bucket)", **{f"w{k}": f"sum(w{k})" for k in slots}},
        )
        damping = sqrt(greatest("tokens", lit(1)))
        scores = array(
            *(coalesce(f"w{k}", lit(0.0)) / damping + self.log_priors[k] for k in slots)
        )
        # A generator's value is never inlined into the lambda that uses it, where it would be computed per domain.
        return (
            summed.select(*keys, "tokens", scores.cast("array<double>").alias("scores"))
            .selectExpr("*", "explode(array(array_max(scores))) AS best")
            .withColumn("odds", expr("transform(scores, score -> exp(score - best))"))
            .selectExpr(
                "*",
                "explode(array(aggregate(odds, 0D, (total, odd) -> total + odd))) AS all_odds",
            )
            .selectExpr(
                *keys, "tokens", "transform(odds, odd -> odd / all_odds) AS posteriors"
            )
        )


def fit_domain_classifier(examples: DataFrame, label: str) -> DomainClassifier:
    """Learn from a labelled table, whose column ``label`` names the domain of each ``text``.

    Examples without a label or without words are ignored. There may be any number of domains, or none.
    """
    labelled = examples.select(col(label).cast("string").alias("domain"), "text")
    counts = checkpoint(
        _hash_words(labelled, ["domain"]).dropna().groupBy("domain", "bucket").count()
    )
    sizes = dict(sorted(counts.groupBy("domain").sum("count").collect()))

    words = sum(sizes.values())
    pooled = F.sum("count") / max(words, 1)
    shares = [
        F.sum(when(col("domain") == domain, col("count")).otherwise(0)) / sizes[domain]
        for domain in sizes
    ]
    logs = [
        log((1 - SMOOTHING) * share + SMOOTHING * pooled).alias(f"w{k}")
        for k, share in enumerate(shares)
    ]
    weights = counts.groupBy("bucket").agg(pooled.alias("pooled"), *logs).drop("pooled")
    return DomainClassifier(
        list(sizes), [math.log(size / words) for size in sizes.values()], weights
    )
