"""Least squares regression, multicollinearity checks, train/test splits and error metrics.

A single distributed pass reduces a DataFrame to its column means and centred cross products. These are sufficient
statistics for any linear fit or variance inflation factor (VIF), and their size depends only on the column count.
Unlike MLlib's solver, which silently returns one of many solutions, this module reports when a fit is not unique.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from cohortlens.functions.literals import quoted
from cohortlens.functions.numeric import weighted_sum
from cohortlens.operators.correlation import compute_pair_statistics
from cohortlens.operators.rollup import Measures

# Features are treated as linearly dependent when their correlation matrix has an eigenvalue below this threshold.
DEPENDENCE_TOLERANCE = 1e-12
INFLATION_TIE_TOLERANCE = 1e-9
SPLIT_BUCKETS = 10_000


def is_held_out(key: str, seed: int, test_fraction: float = 0.2) -> Column:
    """Flag rows in the test set. The split hashes the key, so adding rows never reassigns existing ones."""
    bucket = f"bigint(conv(left(md5(concat('{seed}:', {quoted(key)})), 8), 16, 10)) % {SPLIT_BUCKETS}"
    return expr(f"{bucket} < {round(test_fraction * SPLIT_BUCKETS)}")


def one_hot_encode(
    column: str, levels: Sequence[str], prefix: str
) -> dict[str, Column]:
    """Return a 0/1 indicator column per level, dropping the alphabetically first level as the baseline."""
    return {
        prefix + level.lower(): (col(column) == level).cast("double")
        for level in sorted(levels)[1:]
    }


@dataclass(frozen=True)
class LinearModel:
    """A least-squares fit on ``rows`` rows. Without a unique solution, terms are None and predictions are null."""

    rows: int
    intercept: float | None
    coefficients: Mapping[str, float | None]

    def terms(self) -> dict[str, float | None]:
        """Return the 'intercept' followed by each feature's coefficient."""
        return {"intercept": self.intercept, **self.coefficients}

    def prediction(self) -> Column:
        """Return the predicted value as an expression over the feature columns."""
        if self.intercept is None:
            return lit(None).cast("double")
        return weighted_sum(self.coefficients) + self.intercept


class EliminationResult(NamedTuple):
    """The step at which a feature was dropped (None if retained) and its last computed VIF."""

    step: int | None
    factor: float | None


@dataclass(frozen=True)
class Moments:
    """The row count, means and centred cross products of a set of columns."""

    columns: Sequence[str]
    rows: int
    means: np.ndarray
    scatter: np.ndarray

    def _standardised(
        self, features: Sequence[str]
    ) -> tuple[list[int], np.ndarray, np.ndarray | None]:
        """Return the feature indices, scale factors and correlation matrix (None if linearly dependent)."""
        indices = [self.columns.index(name) for name in features]
        scales = np.sqrt(self.scatter.diagonal()[indices])
        if self.rows <= len(features) or not np.all((scales > 0) & np.isfinite(scales)):
            return indices, scales, None
        corr = self.scatter[np.ix_(indices, indices)] / np.outer(scales, scales)
        return (
            indices,
            scales,
            corr if np.linalg.eigvalsh(corr)[0] > DEPENDENCE_TOLERANCE else None,
        )

    def fit(self, features: Sequence[str], target: str) -> LinearModel:
        """Fit an ordinary least squares model with an intercept."""
        indices, scales, corr = self._standardised(features)
        if corr is None:
            return LinearModel(self.rows, None, dict.fromkeys(features))
        target_index = self.columns.index(target)
        slopes = (
            np.linalg.solve(corr, self.scatter[indices, target_index] / scales) / scales
        )
        intercept = float(self.means[target_index] - slopes @ self.means[indices])
        return LinearModel(self.rows, intercept, dict(zip(features, slopes.tolist())))

    def inflation_factors(self, features: Sequence[str]) -> dict[str, float | None]:
        """Return each feature's VIF, 1 / (1 - R^2). All values are None if the features are linearly dependent."""
        *_, corr = self._standardised(features)
        if corr is None:
            return dict.fromkeys(features)
        return dict(
            zip(features, np.maximum(np.linalg.inv(corr).diagonal(), 1).tolist())
        )

    def eliminate_collinear(
        self, features: Sequence[str], limit: float
    ) -> dict[str, EliminationResult]:
        """Repeatedly drop the highest-VIF feature until none exceeds ``limit``. Ties drop the later feature."""
        dropped: dict[str, EliminationResult] = {}
        vifs = self.inflation_factors(features)
        while None not in vifs.values() and (max_vif := max(vifs.values())) > limit:
            to_drop = [
                name
                for name in vifs
                if vifs[name] >= max_vif * (1 - INFLATION_TIE_TOLERANCE)
            ][-1]
            dropped[to_drop] = EliminationResult(len(dropped) + 1, vifs[to_drop])
            vifs = self.inflation_factors([name for name in vifs if name != to_drop])
        return {
            name: dropped.get(name) or EliminationResult(None, vifs[name])
            for name in features
        }


def compute_subset_moments(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[Column]
) -> list[Moments]:
    """Compute moments for each subset in one pass, skipping rows with missing values. Subsets may overlap."""
    exploded_df = df.dropna(subset=list(columns)).select(
        "*", posexplode(array(*subsets)).alias("subset", "_member")
    )
    stats_df = compute_pair_statistics(
        exploded_df.filter("_member"),
        list(combinations_with_replacement(columns, 2)),
        ["subset"],
    )

    row_counts = [0] * len(subsets)
    means = np.zeros((len(subsets), len(columns)))
    scatter = np.zeros((len(subsets), len(columns), len(columns)))
    # Only one row per subset and column pair is collected to the driver.
    for row in stats_df.select(
        "subset", "x_name", "y_name", "n", "mean_x", "sxy"
    ).collect():
        x = columns.index(row.x_name)
        y = columns.index(row.y_name)
        row_counts[row.subset] = row.n
        means[row.subset, x] = row.mean_x
        scatter[row.subset, x, y] = scatter[row.subset, y, x] = row.sxy
    return [
        Moments(list(columns), *subset_stats)
        for subset_stats in zip(row_counts, means, scatter)
    ]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over the rows with no missing values in ``columns``."""
    return compute_subset_moments(df, columns, [lit(True)])[0]


def error_metrics(
    actual_col: str, predicted_col: str, log_target: bool = False
) -> Measures:
    """Return the ``mae``, ``rmse`` and ``r2`` measures. ``r2`` is null for a constant target.

    With ``log_target``, the target is ln(1 + amount): ``mae`` and ``rmse`` are reported on the original scale,
    while ``r2`` stays on the log scale.
    """
    y_true = quoted(actual_col)
    y_pred = quoted(predicted_col)
    error = (
        f"(expm1({y_pred}) - expm1({y_true}))"
        if log_target
        else f"({y_pred} - {y_true})"
    )
    return {
        "mae": f"avg(abs{error})",
        "rmse": f"greatest(sqrt(avg(pow({error}, 2))), avg(abs{error}))",
        "r2": f"IF(min({y_true}) < max({y_true}), 1 - avg(pow({y_pred} - {y_true}, 2)) / var_pop({y_true}), NULL)",
    }
