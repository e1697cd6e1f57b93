"""Bootstrapped confidence bands around trend lines.

Conventional resampling would shuffle the table once per resample. The Poisson bootstrap (Hanley and
MacGibbon, 2006) instead gives each row an independent Poisson weight, so all resamples are aggregated in one pass.
Weights are derived from a hash of the row's key, making them deterministic across retries and repartitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, broadcast

from cohortlens.execution import checkpoint, ensure_parallelism
from cohortlens.functions.literals import nested_literal, quoted
from cohortlens.operators.correlation import Pair, compute_pair_statistics
from cohortlens.operators.reshape import double_array_sql
from cohortlens.operators.rollup import summarise

# The probability of a count above 12 is below the resolution of a 32-bit random value.
_MAX_POISSON_COUNT = 12


def _poisson_count_sql(uniform_bits: str) -> str:
    """Build SQL that maps a uniform 32-bit integer to a Poisson(1) count."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cases = " ".join(
        f"WHEN {uniform_bits} < {int(p * 2**32)} THEN {count}"
        for count, p in enumerate(cdf)
    )
    return f"CASE {cases} ELSE {_MAX_POISSON_COUNT} END"


def _quantile_of_sorted(values: str, quantile: float) -> str:
    position = f"({quantile}D * (size({values}) - 1))"
    lower, upper = (
        f"get({values}, int({round_fn}{position}))" for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor{position})"


def _fit_bootstrap_lines(centred: DataFrame, resamples: int) -> DataFrame:
    """Fit a line to each resample and collect the ``lines`` per pair, skipping resamples with a constant x."""
    resampled = (
        centred.selectExpr("*", f"explode(sequence(1, {resamples})) AS resample")
        .selectExpr("*", "shiftrightunsigned(xxhash64(row_seed, resample), 32) AS bits")
        .selectExpr(
            "pair", "resample", "x", "y", f"{_poisson_count_sql('bits')} AS copies"
        )
        .filter("copies > 0")
    )
    terms = {"mean_x": "x", "mean_y": "y", "mean_xx": "x * x", "mean_xy": "x * y"}
    weighted_means = {
        name: f"sum(copies * {term}) / sum(copies)" for name, term in terms.items()
    }
    fits = (
        summarise(
            resampled,
            ["pair", "resample"],
            {**weighted_means, "varies": "min(x) < max(x)"},
        )
        .selectExpr(
            "*",
            "try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x) AS slope",
        )
        .filter("varies AND slope IS NOT NULL")
    )
    return summarise(
        fits,
        ["pair"],
        {"lines": "collect_list(struct(slope, mean_y - slope * mean_x AS intercept))"},
    )


def compute_trend_bands(
    df: DataFrame,
    key: str,
    pairs: Sequence[Pair],
    points: int = 100,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Evaluate each (x, y) pair's least-squares line and confidence band at ``points`` evenly spaced x values.

    Pairs with fewer than two distinct x values produce no rows. ``df`` is scanned twice. The size of collected lists
    and broadcasts is bounded by the number of pairs and resamples.
    """
    pair_index = (
        array_position(
            nested_literal(list(pairs), "array<array<string>>"),
            array("x_name", "y_name"),
        )
        - 1
    )
    trends = checkpoint(
        compute_pair_statistics(df, pairs)
        .filter("sxx > 0")
        .withColumn("pair", pair_index.cast("int"))
    )

    centred = (
        ensure_parallelism(df)
        .selectExpr(
            f"xxhash64({seed}, {quoted(key)}) AS row_seed",
            f"posexplode(array({', '.join(double_array_sql(pair) for pair in pairs)})) AS (pair, xy)",
        )
        .join(broadcast(trends), "pair")
        .selectExpr("pair", "row_seed", "xy[0] - mean_x AS x", "xy[1] - mean_y AS y")
        .dropna()
    )
    tail_probability = (1 - confidence) / 2
    return (
        trends.join(broadcast(_fit_bootstrap_lines(centred, resamples)), "pair", "left")
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr("*", f"min_x + (max_x - min_x) * point / {points - 1} AS x")
        .selectExpr(
            "*",
            "sort_array(transform(lines, l -> mean_y + l.intercept + l.slope * (x - mean_x))) AS heights",
        )
        .selectExpr(
            "x_name AS x_measure",
            "y_name AS y_measure",
            "point",
            "x",
            "mean_y + slope * (x - mean_x) AS fitted",
            f"{_quantile_of_sorted('heights', tail_probability)} AS band_low",
            f"{_quantile_of_sorted('heights', 1 - tail_probability)} AS band_high",
        )
    )
