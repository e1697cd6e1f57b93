"""Tests for ranking across multiple partitions, using pandas on the full table as the reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from cohortlens.functions.literals import from_records
from cohortlens.operators import ranking
from cohortlens.operators.percentiles import (
    approx_cohort_percentiles,
    cohort_percentiles,
    percentile_rank,
)
from cohortlens.operators.reshape import nullify_non_finite
from tests.support import column, get_physical_plan

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture(scope="module")
def table():
    """Build skewed data with one dominant group, many small groups, and one value in about a third of the rows."""
    rng = np.random.default_rng(7)
    size = 3000
    groups = np.where(
        rng.random(size) < 0.7, "hot", rng.integers(0, 300, size).astype(str)
    ).astype(object)
    groups[rng.random(size) < 0.15] = None
    values = np.where(rng.random(size) < 0.33, 0, rng.normal(size=size).round(2))
    values[rng.random(size) < 0.05] = np.nan
    return pd.DataFrame(
        {
            "id": range(size),
            "group": groups,
            "value": values,
            "weight": rng.integers(-2, 3, size),
        }
    )


@pytest.fixture
def rows(spark, table):
    return nullify_non_finite(spark.createDataFrame(table)).repartition(5)


def sort_by_value_desc(table):
    return table.sort_values(["value", "id"], ascending=[False, True])


def reference_row_numbers(table):
    return (
        sort_by_value_desc(table).groupby("group", dropna=False).cumcount() + 1
    ).sort_index()


def test_global_row_numbers_are_consecutive(rows, table):
    numbered_df = ranking.number_rows(rows, [desc("value"), "id"], start=2**40)
    assert (
        column(numbered_df, "id", "place") == sort_by_value_desc(table)["id"].tolist()
    )
    assert column(numbered_df, "place", "place") == list(
        range(2**40, 2**40 + len(table))
    )
    assert numbered_df.rdd.getNumPartitions() > 1


def test_grouped_row_numbers_continue_across_partitions(rows, table):
    numbered_df = ranking.number_rows(rows, [desc("value"), "id"], by=["group"])
    assert column(numbered_df, "place", "id") == reference_row_numbers(table).tolist()


def test_number_rows_distributes_skewed_group_across_tasks(rows):
    numbered_df = ranking.number_rows(rows, [desc("value"), "id"], by=["group"])
    numbered_df = numbered_df.withColumn("task", spark_partition_id())
    assert len({row.task for row in numbered_df.collect() if row.group == "hot"}) > 2


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_numbers_are_stable_after_shuffle_output_loss(spark, rows, by):
    numbered_df = ranking.number_rows(rows, [desc("value"), "id"], by)
    before = sorted((row.id, row.place) for row in numbered_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted((row.id, row.place) for row in numbered_df.collect()) == before


def test_running_total_distributes_skewed_group_across_tasks(rows):
    totals_df = ranking.running_total(rows, ["group"], ["id"], "weight").withColumn(
        "task", spark_partition_id()
    )
    partition_ids = pd.Series(
        [row.task for row in totals_df.collect() if row.group == "hot"]
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.5


def test_running_totals_allow_zero_and_negative_weights(rows, table):
    totals_df = ranking.running_total(rows, ["group"], ["id"], "weight")
    weights = table.groupby("group", dropna=False)["weight"]
    assert (
        column(totals_df, "weight_before", "id")
        == (weights.cumsum() - table["weight"]).tolist()
    )
    assert column(totals_df, "weight_total", "id") == weights.transform("sum").tolist()


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_matches_pandas(rows, table, k):
    top_df = ranking.top_k_per_group(rows, ["group"], [desc("value"), "id"], k)
    assert {row.id: row.place for row in top_df.collect()} == reference_row_numbers(
        table
    ).loc[lambda rank: rank <= k].to_dict()


def test_top_k_applies_limit_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_physical_plan(
        ranking.top_k_per_group(rows, ["group"], ["id"], 3)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(ranking.top_k(rows, ["id"], 3))


def test_sample_is_uniform_and_independent_of_row_order(rows):
    sample = column(ranking.sample_rows(rows, "id", 400, seed=1), "id", "id")
    assert sample == column(
        ranking.sample_rows(rows.orderBy("value"), "id", 400, seed=1), "id", "id"
    )
    assert sample != column(ranking.sample_rows(rows, "id", 400, seed=2), "id", "id")
    assert len(set(sample)) == 400
    assert all(
        70 < count < 130 for count in np.histogram(sample, bins=4, range=(0, 3000))[0]
    )


def test_percentile_rank_averages_ties(spark):
    values = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("a", 3),
        ("a", None),
        ("lone", 5),
        (None, 5),
    ]
    df = from_records(
        spark,
        [(index, *value) for index, value in enumerate(values)],
        "id int, k string, v double",
    )
    assert column(percentile_rank(df, ["k"], "v"), "percentile", "id") == [
        25,
        62.5,
        62.5,
        100,
        None,
        100,
        None,
    ]


@pytest.mark.parametrize(
    ("rank", "tolerance"),
    [(cohort_percentiles, 1e-12), (approx_cohort_percentiles, 0.5)],
)
def test_percentiles_within_groups(rows, table, rank, tolerance):
    actual = np.array(
        column(rank(rows, "id", "group", ["weight", "value"]), "value", "id"),
        dtype=float,
    )
    np.testing.assert_allclose(
        actual,
        table.groupby("group")["value"].rank(pct=True) * 100,
        rtol=0,
        atol=tolerance,
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_approx_percentiles_when_cohort_exceeds_sketch_size(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "cohortlens.operators.percentiles.BROADCAST_GRID_BYTES", broadcast_limit
    )
    df = spark.range(120_000, numPartitions=7).selectExpr(
        "id", "'a' AS k", "IF(id % 3 = 0, 0, hash(id)) AS v"
    )
    estimates = (
        approx_cohort_percentiles(df, "id", "k", ["v"]).orderBy("id").toPandas()["v"]
    )
    np.testing.assert_allclose(
        estimates, df.toPandas()["v"].rank(pct=True) * 100, rtol=0, atol=0.5
    )
