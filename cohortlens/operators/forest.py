"""Deterministic random forest regression on MLlib.

MLlib's bootstrap sampling depends on partitioning and row order, and its tie-breaking between splits depends on the
order in which partial sums are merged. Both are made deterministic, so the same data gives the same model anywhere.

A training set with few partitions would leave most cores idle, so it is trained as concurrent subforests (``groves``),
each an MLlib forest over all rows with its own seed. A larger training set is binned, cached and fitted once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, rint

from cohortlens.execution import checkpoint, run_concurrently
from cohortlens.functions.numeric import weighted_sum

# Target parallelism: subforests are added until this many tasks can run concurrently.
BUSY_TASKS = 8

# Labels are quantised to about a millionth of their range, regardless of size. This makes their sums exact in any
# summation order, and also their sums of squares in the small nodes where splits can tie.
LABEL_BITS = 20

# Each partition shuffles a full set of split histograms, regardless of its row count. Partitions therefore start at
# the minimum size, and grow towards the maximum once there are enough of them to saturate a cluster.
MIN_PARTITION_ROWS = 200_000
MAX_PARTITION_ROWS = 5_000_000
TARGET_PARTITIONS = 2_000

# MLlib can cache each row's node ID per tree, which saves small fits from sending the trees with every task. This
# nearly triples task input, so partitions above the limit traverse the trees instead, with identical results.
MAX_CACHED_NODE_IDS = 10_000_000

# MLlib adds the partition index to the seed, so subforest seeds must differ by more than the partition count.
_SEED_STRIDE = 10_000_019


class _SubforestModel(RandomForestRegressionModel):
    # When listing a model's params, PySpark evaluates every attribute that is not a plain property. For
    # ``trees`` that creates a Python wrapper per tree, which takes about as long as training on a small table.
    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _SubforestRegressor(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _SubforestModel:
        return _SubforestModel(java_model)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters: number of trees, maximum depth and bootstrap seed."""

    trees: int = 300
    depth: int = 8
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. If the training set was empty, it has no subforests and predicts null."""

    features: Sequence[str]
    groves: Sequence[RandomForestRegressionModel] = ()
    lowest: float | None = None
    highest: float | None = None

    def _shares(self) -> list[float]:
        tree_counts = [model.getNumTrees for model in self.groves]
        return [count / sum(tree_counts) for count in tree_counts]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean prediction of all trees as ``output_col``, bounded by the range of the training targets."""
        if not self.groves:
            return df.withColumn(output_col, lit(None).cast("double"))
        scored_df = _with_feature_vector(df, self.features)
        for model in self.groves:
            scored_df = model.transform(scored_df)
        mean = weighted_sum(
            {
                model.getPredictionCol(): weight
                for model, weight in zip(self.groves, self._shares())
            }
        )
        return scored_df.select(
            *df.columns, least(mean + self.lowest, lit(self.highest)).alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error, averaged over all trees."""
        if not self.groves:
            return {}
        gains = np.dot(
            self._shares(),
            [model.featureImportances.toArray() for model in self.groves],
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df
    )


def _choose_partition_count(num_rows: int) -> int:
    """Choose a partition count from the row count alone, independent of the cluster."""
    return max(
        min(math.ceil(num_rows / MIN_PARTITION_ROWS), TARGET_PARTITIONS),
        math.ceil(num_rows / MAX_PARTITION_ROWS),
    )


def fit_forest(
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Train trees on bootstrap samples, considering all features at every split. Scans ``train_df`` twice."""
    num_rows, min_target, max_target = train_df.agg(
        F.count("*"), F.min(target), F.max(target)
    ).first()
    if num_rows == 0:
        return Forest(features)

    num_partitions = _choose_partition_count(num_rows)
    num_subforests = min(math.ceil(BUSY_TASKS / num_partitions), settings.trees)
    step = 2.0 ** (math.frexp(max_target - min_target)[1] - LABEL_BITS)
    label = (rint((col(target) - min_target) / step) * step).alias("label")
    partitioned_df = train_df.repartition(num_partitions, key).sortWithinPartitions(key)
    examples_df = checkpoint(
        _with_feature_vector(partitioned_df, features).select("_features", label)
    )

    def fit_subforest(index: int) -> RandomForestRegressionModel:
        num_trees = len(range(index, settings.trees, num_subforests))
        return _SubforestRegressor(
            featuresCol="_features",
            predictionCol=f"_grove_{index}",
            numTrees=num_trees,
            maxDepth=settings.depth,
            featureSubsetStrategy="all",
            seed=settings.seed + index * _SEED_STRIDE,
            cacheNodeIds=num_trees * num_rows / num_partitions <= MAX_CACHED_NODE_IDS,
        ).fit(examples_df)

    return Forest(
        features,
        run_concurrently(train_df.sparkSession, fit_subforest, range(num_subforests)),
        min_target,
        max_target,
    )
