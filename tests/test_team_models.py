"""Tests for team models and collinearity reports against NumPy reference results on the full team table."""

import numpy as np
import pytest

from cohortlens.plans.teams import queries, sql
from cohortlens.plans.teams.contest import FEATURES, MODEL_FEATURES
from cohortlens.plans.teams.profile import BOOTSTRAP_TREND_PAIRS
from tests.support import (
    assert_same_rows,
    held_out,
    fit_least_squares,
    compute_regression_metrics,
    run_sql,
)

TARGET_COLUMN = "market_value_eur"


@pytest.fixture(scope="module", params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def teams(tables):
    return run_sql(tables, sql.TEAM_APPEARANCE_MEANS).to_pandas()


def fits(teams, seed):
    """Fit each model and yield its name, training set, test set, coefficients and test predictions."""
    complete_cases = teams.dropna(subset=[*FEATURES, TARGET_COLUMN])
    is_test = complete_cases["team"].map(lambda team: held_out(team, seed))
    train = complete_cases[~is_test]
    test = complete_cases[is_test]
    for model, features in MODEL_FEATURES.items():
        coefs = fit_least_squares(train[list(features)], train[TARGET_COLUMN])
        yield model, train, test, coefs, coefs[0] + test[list(features)] @ coefs[1:]


def contest(teams, seed):
    return [
        {"model": model, "train_teams": len(train), "test_teams": len(test)}
        | compute_regression_metrics(test[TARGET_COLUMN], predictions)
        for model, train, test, _, predictions in fits(teams, seed)
    ]


def compute_vif(teams, feature, features):
    predictors = teams[[name for name in features if name != feature]]
    coefs = fit_least_squares(predictors, teams[feature])
    return 1 / (
        1
        - compute_regression_metrics(teams[feature], coefs[0] + predictors @ coefs[1:])[
            "r2"
        ]
    )


def test_holdout_metrics(spark, tables, teams):
    assert_same_rows(
        queries.team_value_regression_job(spark, tables), contest(teams, 42), 1e-8
    )


def test_coefficients_and_residuals(spark, tables, teams):
    expected_coefficients, expected_residuals = [], []
    for model, _, test, coefs, predictions in fits(teams, 42):
        for term, value in zip(["intercept", *MODEL_FEATURES[model]], coefs):
            expected_coefficients.append(
                {"model": model, "term": term, "coefficient": value}
            )
        for team, actual, predicted in zip(
            test["team"], test[TARGET_COLUMN], predictions
        ):
            residual_fields = {
                "actual": actual,
                "predicted": predicted,
                "residual": actual - predicted,
            }
            expected_residuals.append({"model": model, "team": team, **residual_fields})
    assert_same_rows(
        queries.team_model_coefficients(spark, tables), expected_coefficients, 1e-8
    )
    assert_same_rows(
        queries.team_model_residuals(spark, tables), expected_residuals, 1e-8
    )


def test_model_comparison_across_five_seeds(spark, tables, teams):
    expected = []
    for seed in range(42, 47):
        scores = contest(teams, seed)
        expected += [
            {"seed": seed, **score, "is_winner": score["r2"] > other["r2"]}
            for score, other in (scores, scores[::-1])
        ]
    for row in expected:
        row["seeds_won"] = sum(
            other["is_winner"] for other in expected if other["model"] == row["model"]
        )
    assert_same_rows(queries.team_model_seed_stability(spark, tables), expected, 1e-8)


def test_variance_inflation_factors(spark, tables, teams):
    complete_cases = teams.dropna(subset=list(FEATURES))
    vifs = {name: compute_vif(complete_cases, name, FEATURES) for name in FEATURES}
    expected = [
        {
            "feature": name,
            "teams": len(complete_cases),
            "vif": vif,
            "concerning": vif > 10,
        }
        for name, vif in vifs.items()
    ]
    assert_same_rows(queries.team_feature_vif(spark, tables), expected, 1e-8)


def test_elimination_of_collinear_features(spark, tables, teams):
    top_features = run_sql(
        tables, f"FROM ({sql.TEAM_FEATURE_SCREENING}) ORDER BY place LIMIT 13"
    )["feature"].to_pylist()
    complete_cases = teams.dropna(subset=top_features)
    remaining = list(top_features)
    expected = {
        name: {"feature": name, "screening_place": rank}
        for rank, name in enumerate(top_features, start=1)
    }
    for step in range(1, 14):
        for name in remaining:
            expected[name].update(
                dropped_in_round=None, vif=compute_vif(complete_cases, name, remaining)
            )
        max_vif_feature = max(remaining, key=lambda name: expected[name]["vif"])
        if expected[max_vif_feature]["vif"] <= 10:
            break
        expected[max_vif_feature]["dropped_in_round"] = step
        remaining.remove(max_vif_feature)
    assert_same_rows(
        queries.team_vif_elimination(spark, tables), list(expected.values()), 1e-8
    )


def test_confidence_bands_match_numpy_bootstrap(spark, tables):
    totals = run_sql(
        tables, f"FROM ({sql.TEAM_EXPLORATION_JOB}) ORDER BY team"
    ).to_pandas()
    bands = (
        queries.team_trend_bootstrap_bands(spark, tables)
        .toPandas()
        .sort_values("point")
    )
    rng = np.random.default_rng(0)
    assert len(bands) == 100 * len(BOOTSTRAP_TREND_PAIRS)
    for pair, band in bands.groupby(["x_measure", "y_measure"]):
        x, y = totals[list(pair)].dropna().to_numpy(float).T
        grid = np.linspace(x.min(), x.max(), 100)
        indices = rng.integers(0, len(x), (20_000, len(x)))
        mean_x = x[indices].mean(axis=1, keepdims=True)
        mean_y = y[indices].mean(axis=1, keepdims=True)
        slopes = ((x[indices] - mean_x) * y[indices]).mean(axis=1, keepdims=True) / x[
            indices
        ].var(axis=1, keepdims=True)
        bounds = np.percentile(
            mean_y + slopes * (grid - mean_x), [0.5, 6, 94, 99.5], axis=0
        )
        np.testing.assert_allclose(band["x"], grid, atol=1e-9)
        np.testing.assert_allclose(
            band["fitted"], np.polyval(np.polyfit(x, y, 1), grid), atol=1e-6
        )
        assert band["band_low"].between(bounds[0], bounds[1]).all()
        assert band["band_high"].between(bounds[2], bounds[3]).all()


def test_reports_return_placeholder_rows_for_empty_input(spark, empty_tables):
    stability = queries.team_model_seed_stability(spark, empty_tables).collect()
    assert [tuple(row[2:]) for row in stability] == [
        (0, 0, None, None, None, False, 0)
    ] * 10
    assert [
        tuple(row[1:])
        for row in queries.team_feature_vif(spark, empty_tables).collect()
    ] == [(0, None, None)] * 11
    elimination = queries.team_vif_elimination(spark, empty_tables).collect()
    assert [tuple(row[2:]) for row in elimination] == [(None, None)] * 13
    assert queries.team_trend_bootstrap_bands(spark, empty_tables).isEmpty()
