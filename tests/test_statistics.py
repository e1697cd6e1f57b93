"""Tests for distributions, correlations and least squares against NumPy and hand-calculated results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortlens.functions.literals import from_records
from cohortlens.operators import correlation, distribution, regression
from cohortlens.operators.bootstrap import compute_trend_bands
from cohortlens.operators.rollup import approx_distinct_with_total, summarise
from cohortlens.operators.scoring import minmax_scale
from tests.support import column, collect_as_map

pytestmark = pytest.mark.usefixtures("scattered")

COLUMNS = ["x", "gappy", "flat", "none"]


@pytest.fixture
def tiny(spark):
    rows = [
        (1, 1, 0.1, None),
        (2, None, 0.1, None),
        (3, 2, 0.1, None),
        (10, 7, 0.1, None),
    ]
    return from_records(
        spark, rows, "x bigint, gappy double, flat double, none double"
    ).repartition(3)


@pytest.fixture(scope="module")
def linear_table():
    """Return correlated features with a large offset that causes catastrophic cancellation in raw sums of squares."""
    rng = np.random.default_rng(3)
    a, b, target_noise, feature_noise = rng.normal(size=(4, 500))
    pdf = pd.DataFrame(
        {
            "id": range(500),
            "a": 1e7 + a,
            "b": 1e-4 * b,
            "c": a + b + 0.1 * feature_noise,
        }
    )
    return pdf.assign(y=3 * a - 2 * b + target_noise, twin=pdf["c"] * 2 + 1)


def test_describe(tiny):
    summary = {
        row[0]: tuple(row[1:]) for row in distribution.describe(tiny, COLUMNS).collect()
    }
    assert summary["x"] == pytest.approx(
        (4, 4, np.std([1, 2, 3, 10], ddof=1), 1, 1.75, 2.5, 4.75, 10)
    )
    assert summary["flat"] == (4, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1)
    assert summary["none"] == (0, *[None] * 7)


def test_exact_and_approx_quartiles_on_high_cardinality_column(spark):
    df = spark.range(200_001, numPartitions=7).selectExpr(
        "double(id * 7919 % 200001) AS v"
    )
    exact = distribution.describe(df, ["v"]).first()
    estimate = distribution.approx_quartiles(df, ["v"]).first()
    assert [exact[name] for name in distribution.QUARTILES] == [
        50_000,
        100_000,
        150_000,
    ]
    assert [estimate[name] for name in distribution.QUARTILES] == pytest.approx(
        [50_000, 100_000, 150_000], abs=200
    )


def test_skewness_is_adjusted_for_bias(tiny):
    skewness = collect_as_map(
        distribution.skewness(tiny, COLUMNS), "column_name", "skewness"
    )
    assert (skewness["x"], skewness["flat"], skewness["none"]) == (
        pytest.approx(1.763633),
        0,
        None,
    )


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(tiny):
    bins = sorted(
        map(
            tuple, distribution.histogram(tiny, ["x", "flat", "none"], bins=3).collect()
        )
    )
    assert bins == [
        ("flat", 1, 0.1, 0.1, 4),
        ("x", 1, 1, 4, 3),
        ("x", 2, 4, 7, 0),
        ("x", 3, 7, 10, 1),
    ]


def test_histogram_bins_large_integers_without_precision_loss(spark):
    df = from_records(
        spark, [(0,), (4 * 10**18 - 1,), (4 * 10**18,), (8 * 10**18,)], "v bigint"
    )
    assert column(distribution.histogram(df, ["v"], bins=2), "value_count", "bin") == [
        2,
        2,
    ]


def test_histogram_assigns_float_on_bin_edge_to_upper_bin(spark):
    df = from_records(spark, [(0.1,), (0.3,), (0.5,)], "v double")
    assert column(distribution.histogram(df, ["v"], bins=2), "value_count", "bin") == [
        1,
        2,
    ]


def test_density_integrates_to_one(tiny):
    curve = (
        distribution.density(tiny, ["x", "flat", "none"], points=200)
        .orderBy("point")
        .toPandas()
    )
    assert set(curve["column_name"]) == {"x"}
    assert np.trapezoid(curve["density"], curve["x"]) == pytest.approx(1, abs=0.003)


def test_correlation_uses_pairwise_complete_observations(tiny):
    matrix = {
        (row[0], row[1]): tuple(row[2:])
        for row in correlation.correlation_matrix(tiny, COLUMNS).collect()
    }
    assert len(matrix) == 16
    assert (
        matrix["x", "gappy"]
        == matrix["gappy", "x"]
        == (3, pytest.approx(np.corrcoef([1, 3, 10], [1, 2, 7])[0, 1]))
    )
    assert matrix["x", "x"] == (4, 1)
    assert matrix["x", "flat"] == matrix["flat", "flat"] == (4, None)
    assert matrix["x", "none"] == (0, None)


def test_constant_y_has_zero_slope_and_null_r2(tiny):
    trend = correlation.compute_pair_statistics(tiny, [("x", "flat")]).first()
    assert (trend.slope, trend.intercept, trend.r2) == (0, pytest.approx(0.1), None)


def test_minmax_scale_uses_full_population_range(tiny):
    scaled_df = minmax_scale(tiny.where("x = 3"), tiny, [], COLUMNS)
    expected = {"x": 200 / 9, "gappy": 100 / 6, "flat": None, "none": None}
    assert collect_as_map(scaled_df, "metric", "scaled_value") == pytest.approx(
        expected
    )


def test_least_squares(spark, linear_table):
    features = ["a", "b", "c"]
    df = spark.createDataFrame(linear_table)
    model = regression.compute_moments(df, [*features, "y"]).fit(features, "y")
    centred = linear_table - linear_table.mean()
    slopes = np.linalg.lstsq(centred[features], centred["y"])[0]
    assert list(model.coefficients.values()) == pytest.approx(slopes, rel=1e-6)
    predictions = column(df.withColumn("p", model.prediction()), "p", "id")
    assert predictions == pytest.approx(
        linear_table["y"].mean() + centred[features] @ slopes, abs=1e-6
    )


@pytest.mark.parametrize(
    ("features", "rows"),
    [(["c", "twin"], 500), (["a", "flat"], 500), (["a", "b"], 2), (["a"], 0)],
)
def test_rank_deficient_fit_returns_nulls(spark, linear_table, features, rows):
    df = spark.createDataFrame(linear_table.assign(flat=0.1)).where(col("id") < rows)
    moments = regression.compute_moments(df, [*features, "y"])
    assert set(moments.fit(features, "y").terms().values()) == {None}
    assert set(moments.eliminate_collinear(features, limit=10).values()) == {
        (None, None)
    }


def test_vif_elimination_drops_later_feature_on_tie(spark, linear_table):
    df = spark.createDataFrame(linear_table).selectExpr("c", "c + 0.01 * y AS near")
    results = regression.compute_moments(df, df.columns).eliminate_collinear(
        df.columns, limit=10
    )
    assert results["c"] == (None, pytest.approx(1))
    assert results["near"].step == 1


def test_r2_is_null_for_a_constant_target(tiny):
    metrics = summarise(tiny, [], regression.error_metrics("flat", "x")).first()
    assert (metrics.mae, metrics.r2) == (pytest.approx(3.9), None)


def test_bootstrap_bands_do_not_depend_on_partitioning(spark, linear_table):
    df = spark.createDataFrame(linear_table.head(40).assign(flat=1.0))
    pairs = [("c", "y"), ("flat", "y")]
    band_dfs = (
        compute_trend_bands(df.repartition(partitions), "id", pairs, points=5)
        for partitions in (1, 11)
    )
    single_partition_pdf, multi_partition_pdf = (
        band_df.orderBy("point").toPandas() for band_df in band_dfs
    )
    assert single_partition_pdf["x_measure"].tolist() == ["c"] * 5
    pd.testing.assert_frame_equal(single_partition_pdf, multi_partition_pdf, rtol=1e-10)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id < 5, 'few', 'many') AS k", "IF(id = 0, '', string(id % 200000)) AS v"
    )

    def estimate_distinct_counts(input_df):
        return collect_as_map(
            approx_distinct_with_total(input_df, "k", {"n": "v"}), "k", "n"
        )

    counts = estimate_distinct_counts(df)
    assert counts == {
        "few": 5,
        "many": pytest.approx(200_000, rel=0.03),
        "Total": pytest.approx(200_000, rel=0.03),
    }
    assert estimate_distinct_counts(df.union(df).repartition(3)) == counts
