"""Resample a corpus to target mixture weights using soft domain membership and only DataFrame operations.

A document's membership is its posterior probability for each domain, and 1 for its source. Sampled at ``rate``, it
contributes an expected rate * tokens * membership to each of those totals. Rates are fitted by projected gradient
descent, minimising the weighted squared error between expected and target totals subject to rate >= 0.

Each step is one aggregation over a narrow table. Residuals are preconditioned with the inverse Gram matrix of the
memberships, so a step size of one is stable and rare domains converge as fast as large ones. The source block of that
matrix is diagonal, so any number of sources can be eliminated on the executors (a Schur complement), and only a
domains-by-domains system is collected to the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count_if,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    zip_with,
)

from cohortlens.execution import BROADCAST_BYTES, checkpoint, stored
from cohortlens.functions.literals import nested_literal, from_records
from cohortlens.llm.domains import DomainClassifier
from cohortlens.llm.rows import (
    DOCUMENT_KEY,
    SEED,
    join_sparse_results,
    private_name,
    text_hash,
    uniform,
)

# Keeps the Gram matrix invertible, since domain and source memberships are always collinear.
_RIDGE_PENALTY = 0.02
_DIAGONAL_SQL = f"(present + {_RIDGE_PENALTY}D * greatest(present, 1))"
_STEPS_PER_CHECKPOINT = 8
_SLOPE_ROW_BYTES = 8 * (_STEPS_PER_CHECKPOINT + 4)

# A total is still improving while a step reduces its error by more than this fraction.
_MIN_PROGRESS = 0.01
_MAX_REPORTED_MISSES = 10


@dataclass(frozen=True)
class MixtureTargets:
    """Relative domain and source weights, and the token budget, which defaults to the corpus size.

    If weights are given, unlisted names get zero weight and names with no tokens are ignored. Otherwise each name's
    current share is raised to the power ``smoothing``: 1 keeps the distribution and 0 makes it uniform. Every source
    has its own target. Use the key None for the null source.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str | None, float] | None = None
    tokens: float | None = None
    smoothing: float = 0.5

    def __post_init__(self) -> None:
        values = [
            *(self.domains or {}).values(),
            *(self.sources or {}).values(),
            self.tokens or 0,
        ]
        if not all(0 <= value < np.inf for value in values):
            raise ValueError("Weights and tokens must be finite and not negative.")


@dataclass(frozen=True)
class DescentSettings:
    """Optional sampling rate cap and stopping criteria for gradient descent.

    A target is missed if the error exceeds ``tolerance`` relative to the target, or to the original total if the
    target is zero. The descent stops once no total changes by more than ``tolerance`` of its original size in a step,
    and no total that misses its target is still improving.
    """

    max_rate: float | None = None
    tolerance: float = 1e-3
    max_steps: int = 100


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``rates`` has one row per document, and ``totals`` has one per domain and one per source.

    ``totals`` holds the original, target and expected token counts, and a ``missed`` flag.
    """

    rates: DataFrame
    totals: DataFrame


def _vector_sum(weight_expr: str, vector_col: str, size: int) -> Column:
    """Return the element-wise sum of the array ``vector_col`` across rows, weighted by ``weight_expr``."""
    sums = ", ".join(
        f"coalesce(sum({weight_expr} * {vector_col}[{k}]), 0)" for k in range(size)
    )
    return expr(f"array({sums})").cast("array<double>")


def _outer_product_sum(
    df: DataFrame, weight_expr: str, vector_col: str, size: int
) -> np.ndarray:
    """Sum the outer product of ``vector_col`` with itself across rows, weighted by ``weight_expr``.

    Grouping by the matrix row index keeps the query plan linear in ``size`` rather than quadratic.
    """
    entries = df.select("*", posexplode(vector_col).alias("line", "entry"))
    matrix = np.zeros((size, size))
    for index, sums in (
        entries.groupBy("line")
        .agg(_vector_sum(f"{weight_expr} * entry", vector_col, size))
        .collect()
    ):
        matrix[index] = sums
    return matrix


def _dot(vector_col: str, coefficients: np.ndarray) -> Column:
    products = zip_with(
        vector_col,
        nested_literal(coefficients.tolist(), "array<double>"),
        lambda x, y: x * y,
    )
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _source_totals(
    rates: DataFrame, num_domains: int, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``present`` and ``expected`` tokens per source, overall and by domain, retaining ``passthrough_cols``."""
    totals = rates.groupBy(col("source").alias("name")).agg(
        F.sum("tokens").cast("double").alias("present"),
        expr("sum(rate * tokens)").alias("expected"),
        _vector_sum("tokens", "posteriors", num_domains).alias("present_in"),
        _vector_sum("rate * tokens", "posteriors", num_domains).alias("expected_in"),
        *(first(name).alias(name) for name in passthrough_cols),
    )
    return checkpoint(totals)


def _shares(
    names: Sequence, token_counts: np.ndarray, weights: Mapping | None, smoothing: float
) -> np.ndarray:
    raw_weights = (
        token_counts**smoothing
        if weights is None
        else np.array([weights.get(name, 0.0) for name in names])
    )
    raw_weights = np.where(token_counts > 0, raw_weights, 0.0)
    return raw_weights / (raw_weights.sum() or 1.0)


def _with_targets(
    sources: DataFrame, targets: MixtureTargets, token_budget: float
) -> DataFrame:
    """Add a ``target`` column with each source's share of ``token_budget``."""
    if targets.sources is None:
        weighted = sources.withColumn(
            "weight", F.pow("present", float(targets.smoothing))
        )
    else:
        records = [(name, float(weight)) for name, weight in targets.sources.items()]
        weights = from_records(
            sources.sparkSession, records, "named string, weight double"
        )
        weighted = sources.join(broadcast(weights), expr("name <=> named"), "left")
    weight = expr("IF(present > 0, coalesce(weight, 0), 0)")
    total_weight = weighted.agg(F.sum(weight)).first()[0] or 1.0
    return weighted.select(
        *sources.columns, (weight / total_weight * token_budget).alias("target")
    )


def _misses_target(
    present_col: str, target_col: str, expected_col: str, tolerance: float
) -> Column:
    scale = expr(f"IF({target_col} > 0, {target_col}, {present_col})")
    return F.abs(col(expected_col) - col(target_col)) > tolerance * greatest(
        scale, lit(1.0)
    )


def _warn_missed_targets(totals: DataFrame) -> None:
    missed = totals.filter("missed")
    if count := missed.count():
        largest_misses = missed.orderBy(
            expr("abs(expected_tokens - target_tokens)").desc(), "kind", "name"
        )
        details = ", ".join(
            f"{row.kind} {row.name!r} gets {row.expected_tokens:.1f} of {row.target_tokens:.1f} tokens"
            for row in largest_misses.take(_MAX_REPORTED_MISSES)
        )
        warnings.warn(
            f"The mixture misses {count} of its targets, all marked in its totals: {details}.",
            stacklevel=3,
        )


def _descend(
    rates: DataFrame,
    sources: DataFrame,
    present: np.ndarray,
    target: np.ndarray,
    settings: DescentSettings,
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Run projected gradient descent and return the fitted rates with the resulting source and domain totals."""
    num_domains = len(present)
    scale = np.maximum(present, 1.0)
    gram = _outer_product_sum(
        rates, "tokens", "posteriors", num_domains
    ) + _RIDGE_PENALTY * np.diag(scale)
    schur_inverse = np.linalg.inv(
        gram
        - _outer_product_sum(sources, f"1 / {_DIAGONAL_SQL}", "present_in", num_domains)
    )
    source_gaps = _vector_sum(
        f"(expected - target) / {_DIAGONAL_SQL}", "present_in", num_domains
    ).alias("source_gaps")
    stats = sources.agg(
        source_gaps,
        expr(f"sum(nvl(octet_length(name), 0) + {_SLOPE_ROW_BYTES}) AS size"),
    ).first()
    can_broadcast = (stats.size or 0) <= BROADCAST_BYTES
    abs_tolerance = settings.tolerance * np.maximum(
        np.where(target > 0, target, present), 1.0
    )
    has_improved = expr("abs(expected - target)") < (1 - _MIN_PROGRESS) * expr(
        "abs(before - target)"
    )
    num_improving = count_if(
        _misses_target("present", "target", "expected", settings.tolerance)
        & has_improved
    )

    # Keep all gradients since the last checkpoint as columns on the source rows, so each step needs only one join.
    checkpointed = rates
    rate = col("rate")
    gradient_cols = []
    expected = present
    for step in range(1, settings.max_steps + 1):
        domain_grad = schur_inverse @ (expected - target - stats.source_gaps)
        source_grad = (
            expr("expected - target") - _dot("present_in", domain_grad)
        ) / expr(_DIAGONAL_SQL)
        lookup = sources.select(
            "name",
            "target",
            expr("expected AS before"),
            *gradient_cols,
            source_grad.alias(f"slope_{step}"),
        )
        gradient_cols.append(f"slope_{step}")
        rate = greatest(
            rate - col(gradient_cols[-1]) - _dot("posteriors", domain_grad), lit(0.0)
        )
        if settings.max_rate is not None:
            rate = least(rate, lit(float(settings.max_rate)))
        if should_checkpoint := step % _STEPS_PER_CHECKPOINT == 0:
            # Write to storage, since a checkpoint would keep the lookup's size estimate, which every join multiplies.
            lookup = stored(lookup, "slopes")
        joined = checkpointed.join(
            broadcast(lookup) if can_broadcast else lookup, expr("source <=> name")
        )
        joined = joined.withColumn("rate", rate).drop("name")
        rates = joined.select(checkpointed.columns)
        sources = _source_totals(
            joined, num_domains, ["target", "before", *gradient_cols]
        )
        if should_checkpoint:
            rates = checkpoint(rates)
            checkpointed = rates
            rate = col("rate")
            gradient_cols = []
        stats = sources.agg(
            source_gaps,
            _vector_sum("1", "expected_in", num_domains).alias("expected"),
            expr("nvl(max(abs(expected - before) / greatest(present, 1)), 0) AS moved"),
            num_improving.alias("on_their_way"),
        ).first()
        previous = expected
        expected = np.array(stats.expected)
        max_change = np.max(np.abs(expected - previous) / scale, initial=stats.moved)
        errors = np.abs(expected - target)
        improving_domains = (errors > abs_tolerance) & (
            errors < (1 - _MIN_PROGRESS) * np.abs(previous - target)
        )
        if (
            max_change <= settings.tolerance
            and not stats.on_their_way
            and not improving_domains.any()
        ):
            break
    return rates, sources, expected


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets = MixtureTargets(),
    settings: DescentSettings = DescentSettings(),
    seed: int = SEED,
) -> Mixture:
    """Fit a sampling ``rate`` for each document and stochastically round it to an integer number of ``copies``.

    ``rates`` has ``doc_id``, ``text_hash``, ``source``, ``tokens``, ``posteriors`` by domain, ``rate`` and ``copies``.
    Rows are grouped by the first three columns and their tokens are summed. Null and empty texts have zero weight:
    they get their source's rate under the domain prior, but are never upsampled. Infeasible targets are approximated
    as closely as possible. Every missed target is flagged in ``totals``, and a warning lists the largest misses.
    Empty input produces no rates, and other columns are not read. One task holds the full word list of a long text.
    """
    keys = [*DOCUMENT_KEY, "source"]
    domains = list(classifier.domains)
    rates = checkpoint(
        classifier.posteriors(
            docs.select("doc_id", text_hash(), "source", "text"), keys
        )
    )
    rates = rates.withColumn("rate", lit(1.0))
    sources = _source_totals(rates, len(domains))
    domain_tokens, total_tokens = sources.agg(
        _vector_sum("1", "present_in", len(domains)), F.sum("present")
    ).first()
    present = np.array(domain_tokens)
    budget = float((total_tokens or 0) if targets.tokens is None else targets.tokens)
    domain_targets = (
        _shares(domains, present, targets.domains, targets.smoothing) * budget
    )
    rates, sources, expected = _descend(
        rates,
        _with_targets(sources, targets, budget),
        present,
        domain_targets,
        settings,
    )
    rates = rates.withColumn("rate", expr("IF(tokens > 0, rate, least(rate, 1))"))

    posteriors = map_from_arrays(
        nested_literal(domains, "array<string>"), "posteriors"
    ).alias("posteriors")
    copies = floor(col("rate") + uniform(seed, *DOCUMENT_KEY)).alias("copies")
    records = zip(
        ["domain"] * len(domains),
        domains,
        present.tolist(),
        domain_targets.tolist(),
        expected.tolist(),
    )
    schema = "kind string, name string, present_tokens double, target_tokens double, expected_tokens double"
    source_totals = sources.select(
        lit("source"), "name", "present", "target", "expected"
    )
    totals = from_records(docs.sparkSession, records, schema).union(source_totals)
    missed = _misses_target(
        "present_tokens", "target_tokens", "expected_tokens", settings.tolerance
    )
    totals = totals.withColumn("missed", missed)
    _warn_missed_targets(totals)
    return Mixture(rates.select(*keys, "tokens", posteriors, "rate", copies), totals)


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs`` ``copies`` times, preserving all columns. Rows with zero copies are dropped."""
    count_col = private_name("copies")
    copy_col = private_name("copy")
    changed = mixture.rates.filter("copies != 1").select(
        *DOCUMENT_KEY, "source", col("copies").alias(count_col)
    )
    joined = join_sparse_results(docs, checkpoint(changed), "left", also_on=["source"])
    return joined.withColumn(
        copy_col, expr(f"explode(array_repeat(true, int(nvl({count_col}, 1))))")
    ).drop(count_col, copy_col)
