"""Test the valuation models: linear regression against NumPy, random forest for holdout accuracy and determinism."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cohortlens.functions.literals import from_records
from cohortlens.operators.forest import ForestSettings, fit_forest
from cohortlens.plans.players import sql as player_sql
from cohortlens.plans.teams import sql as team_sql
from cohortlens.plans.valuation import queries, sql
from cohortlens.plans.valuation.deals import DETAIL_COLUMNS
from cohortlens.plans.valuation.models import FEATURES, TARGET, CandidateModels
from cohortlens.sources.release import get_latest_release
from tests.support import (
    assert_same_rows,
    column,
    fit_least_squares,
    collect_as_map,
    compute_regression_metrics,
    to_records,
    run_sql,
)

# Enough trees to test consistency between outputs. Accuracy is tested with the full forest.
SMALL_FOREST = ForestSettings(trees=9, depth=4)


def get_age_factor(age):
    factors_by_max_age = {20: 1.12, 23: 1.06, 29: 1.0, 32: 0.9}
    return next(
        (
            factor
            for max_age, factor in factors_by_max_age.items()
            if age and age <= max_age
        ),
        0.78,
    )


def fit_linear_model(tables):
    """Fit a reference linear model and return the feature table with predictions, and the coefficients."""
    players = run_sql(tables, sql.PLAYER_MODEL_FEATURES).to_pandas()
    train_pdf = players[~players["is_test"]]
    coefficients = fit_least_squares(train_pdf[list(FEATURES)], train_pdf[TARGET])
    return (
        players.assign(
            predicted=coefficients[0] + players[list(FEATURES)] @ coefficients[1:]
        ),
        coefficients,
    )


@pytest.fixture(scope="module")
def valuation(spark, awkward_tables, tmp_path_factory):
    output_path = str(tmp_path_factory.mktemp("valuation"))
    queries.player_valuation_job(spark, awkward_tables, output_path, SMALL_FOREST)
    return get_latest_release(spark, output_path)


@pytest.mark.parametrize("source", ["sample_tables", "awkward_tables"])
def test_linear_coefficients_and_projections_match_numpy(spark, request, source):
    tables = request.getfixturevalue(source)
    players, coefficients = fit_linear_model(tables)
    train_count = int((~players["is_test"]).sum())
    terms = zip(["intercept", *FEATURES], coefficients)
    expected = [
        {"term": term, "coefficient": value, "train_players": train_count}
        for term, value in terms
    ]
    assert_same_rows(queries.linear_value_coefficients(spark, tables), expected)

    implied_values = dict(zip(players["player_id"], np.expm1(players["predicted"])))
    details = to_records(
        run_sql(tables, player_sql.PLAYER_ROLLUP).select(DETAIL_COLUMNS)
    )
    squads = [row for row in details if row["player_id"] in implied_values]
    for row in squads:
        row["performance_implied_value"] = implied_values[row["player_id"]]
        row["projected_value"] = implied_values[row["player_id"]] * get_age_factor(
            row["age"]
        )
        row["value_gap_eur"] = row["projected_value"] - row["market_value_eur"]
        row["value_gap_pct"] = (
            100 * row["value_gap_eur"] / row["market_value_eur"]
            if row["market_value_eur"]
            else None
        )
    squads.sort(
        key=lambda row: (
            math.inf if row["value_gap_pct"] is None else -row["value_gap_pct"],
            row["player_id"],
        )
    )
    for index, row in enumerate(squads, start=1):
        rank = sum(other["team"] == row["team"] for other in squads[:index])
        row["squad_place"] = None if row["team"] is None else rank
    assert_same_rows(queries.squad_value_projection(spark, tables), squads, 1e-7)


def test_forest_accuracy_is_comparable_to_linear_model(spark, sample_tables):
    players, _ = fit_linear_model(sample_tables)
    test_pdf = players[players["is_test"]]
    eur_metrics = compute_regression_metrics(
        np.expm1(test_pdf[TARGET]), np.expm1(test_pdf["predicted"])
    )
    r2 = compute_regression_metrics(test_pdf[TARGET], test_pdf["predicted"])["r2"]

    linear, forest = (
        queries.value_model_comparison(spark, sample_tables).orderBy("model").collect()
    )
    assert (linear.train_players, linear.test_players) == (
        len(players) - len(test_pdf),
        len(test_pdf),
    )
    assert (linear.mae_eur, linear.rmse_eur, linear.r2) == pytest.approx(
        (eur_metrics["mae"], eur_metrics["rmse"], r2)
    )
    assert (forest.model, forest.train_players, forest.test_players) == (
        "random_forest",
        *linear[1:3],
    )
    assert forest.r2 >= r2 - 0.15


def test_forest_learns_synthetic_signal_regardless_of_partitioning(spark):
    rng = np.random.default_rng(5)
    signal, noise = rng.normal(size=(2, 900))
    pdf = pd.DataFrame(
        {"id": range(900), "signal": signal, "noise": noise, "flat": 1.0}
    )
    df = spark.createDataFrame(
        pdf.assign(y=pdf["signal"].abs() + 0.1 * rng.normal(size=900))
    )
    train_df = df.where("id >= 200")
    test_df = df.where("id < 200")

    def train_forest(input_df):
        return fit_forest(
            input_df, "id", ["signal", "noise", "flat"], "y", ForestSettings(trees=20)
        )

    forest = train_forest(train_df)
    predicted = column(forest.predict(test_df, "p"), "p", "id")
    assert (
        compute_regression_metrics(
            np.array(column(test_df, "y", "id")), np.array(predicted)
        )["r2"]
        > 0.9
    )
    assert sum(subforest.getNumTrees for subforest in forest.groves) == 20
    assert forest.importances() == pytest.approx(
        {"signal": 1, "noise": 0, "flat": 0}, abs=0.03
    )
    assert sum(forest.importances().values()) == pytest.approx(1)
    assert (
        column(
            train_forest(train_df.orderBy("noise").repartition(5)).predict(
                test_df, "p"
            ),
            "p",
            "id",
        )
        == predicted
    )


@pytest.mark.parametrize(("partition_rows", "groves"), [(700, 3), (200, 1)])
def test_multi_partition_forest_is_deterministic(
    spark, monkeypatch, partition_rows, groves
):
    monkeypatch.setattr(
        "cohortlens.operators.forest.MIN_PARTITION_ROWS", partition_rows
    )
    train_df = spark.range(2000).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "14 + sin(id) + sin(id * id) AS y"
    )
    forests = [
        fit_forest(df, "id", ["a", "b"], "y", ForestSettings(trees=6))
        for df in (train_df, train_df.repartition(7))
    ]
    first, second = (
        column(forest.predict(train_df, "p"), "p", "id") for forest in forests
    )
    assert (first, len(forests[0].groves)) == (second, groves)


def test_large_partition_disables_node_id_cache_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr("cohortlens.operators.forest.BUSY_TASKS", 1)
    df = spark.range(40_000).selectExpr(
        "id", "sin(id) AS a", "double(id % 5) AS b", "a * b + sin(id * id) AS y"
    )

    def fit_and_predict():
        forest = fit_forest(
            df, "id", ["a", "b"], "y", ForestSettings(trees=300, depth=3)
        )
        return forest, column(forest.predict(df.where("id < 500"), "p"), "p", "id")

    uncached_forest, predicted = fit_and_predict()
    assert [subforest.getCacheNodeIds() for subforest in uncached_forest.groves] == [
        False
    ]

    monkeypatch.setattr("cohortlens.operators.forest.MAX_CACHED_NODE_IDS", math.inf)
    cached_forest, expected = fit_and_predict()
    assert [subforest.getCacheNodeIds() for subforest in cached_forest.groves] == [True]
    assert predicted == expected
    assert uncached_forest.importances() == cached_forest.importances()


@pytest.mark.parametrize("size", [300, 300_000])
def test_label_precision_is_preserved_across_dataset_sizes(spark, size):
    labels = [0.0, 7.00004, 19.0]
    df = (
        spark.range(size)
        .selectExpr("id", "double(id % 3) AS x")
        .withColumn("y", lit(labels)[col("id") % 3])
    )
    forest = fit_forest(df, "id", ["x"], "y", ForestSettings(trees=1, depth=2))
    assert column(forest.predict(df.where("id < 3"), "p"), "p", "id") == pytest.approx(
        labels, abs=2e-5
    )


def test_forest_trained_on_single_row_predicts_its_label(spark):
    df = spark.range(1).selectExpr("id", "1D AS x", "0.1D AS y")
    forest = fit_forest(df, "id", ["x"], "y", ForestSettings(trees=20))
    assert forest.predict(df, "p").first().p == 0.1
    assert forest.importances() == {"x": 0}


def test_scores_all_players_and_projects_only_modelled_players(
    awkward_tables, valuation
):
    players_df = valuation.read("valuations")
    columns = [*DETAIL_COLUMNS, "value_score"]
    assert_same_rows(
        players_df.select(*columns),
        run_sql(awkward_tables, player_sql.SCORED_PLAYERS).select(columns),
    )

    modelled_ids = set(
        run_sql(awkward_tables, sql.PLAYER_MODEL_FEATURES)["player_id"].to_pylist()
    )
    for row in players_df.collect():
        assert row.age_adjustment_factor == get_age_factor(row.age)
        if row.player_id not in modelled_ids:
            assert (
                row.performance_implied_value
                is row.projected_value
                is row.value_gap_pct
                is None
            )
            continue
        assert row.projected_value == pytest.approx(
            row.performance_implied_value * get_age_factor(row.age)
        )
        gap = row.projected_value - row.market_value_eur
        assert row.value_gap_pct == (
            pytest.approx(100 * gap / row.market_value_eur)
            if row.market_value_eur
            else None
        )


def test_deal_boards_match_job_output(spark, awkward_tables, valuation):
    players = (
        valuation.read("valuations")
        .where("value_gap_pct IS NOT NULL")
        .toPandas()
        .sort_values("player_id")
    )
    ranked_players = players.sort_values(
        "value_gap_pct", ascending=False, kind="stable"
    )
    expected = {
        "best_deals": ranked_players.head(15),
        "most_overvalued": players.sort_values("value_gap_pct", kind="stable").head(10),
        "team_best": ranked_players.dropna(subset="team").drop_duplicates("team"),
    }
    boards = (
        queries.deal_boards(spark, awkward_tables, SMALL_FOREST)
        .toPandas()
        .sort_values("place")
    )
    for name, expected_board in expected.items():
        board = boards[boards["board"] == name]
        assert board["place"].tolist() == list(range(1, len(expected_board) + 1))
        assert board["player_id"].tolist() == expected_board["player_id"].tolist()
        assert (
            board["value_gap_pct"].tolist() == expected_board["value_gap_pct"].tolist()
        )


def test_scatter_sample_and_holdout_predictions_match_job_output(
    spark, awkward_tables, valuation
):
    modelled_df = valuation.read("valuations").where("projected_value IS NOT NULL")
    sample_df = queries.value_scatter_sample(spark, awkward_tables, forest=SMALL_FOREST)
    assert collect_as_map(sample_df, "player_id", "projected_value") == collect_as_map(
        modelled_df, "player_id", "projected_value"
    )
    points = sample_df.toPandas().sort_values(["market_value_eur", "player_id"])
    assert (points["point_no"] == points.groupby("position").cumcount() + 1).all()
    assert set(points["axis_max"]) == {
        points[["market_value_eur", "projected_value"]].max(axis=None)
    }

    holdout_df = queries.forest_holdout_predictions(spark, awkward_tables, SMALL_FOREST)
    implied_values = collect_as_map(
        modelled_df, "player_id", "performance_implied_value"
    )
    test_ids = run_sql(
        awkward_tables, f"FROM ({sql.PLAYER_MODEL_FEATURES}) WHERE is_test"
    )["player_id"].to_pylist()
    assert collect_as_map(holdout_df, "player_id", "predicted_eur") == {
        player: implied_values[player] for player in test_ids
    }


def test_extract_panels_match_source_tables(spark, awkward_tables, valuation, tmp_path):
    def collect_pairs(df, subject_col, value_col, order_by="place"):
        return list(
            map(tuple, df.orderBy(order_by).select(subject_col, value_col).collect())
        )

    def run_reference_query(query):
        return spark.createDataFrame(run_sql(awkward_tables, query))

    def filter_board(df, name):
        return df.where(col("board") == name)

    leaders_df = run_reference_query(player_sql.VALUE_SCORE_LEADERBOARDS)
    deals_df = valuation.read("deal_boards")
    teams = collect_pairs(
        run_reference_query(team_sql.TEAM_ROLLUP),
        "team",
        "total_market_value_eur",
        "value_place",
    )
    correlations_df = run_reference_query(player_sql.VALUE_DRIVERS).where(
        "cohort = 'all'"
    )
    score_cols = ("player_id", "value_score")
    gap_cols = ("player_id", "value_gap_pct")
    expected = {
        "teams": teams,
        "radar_teams_top5": teams[:5],
        "players_top10": collect_pairs(
            filter_board(leaders_df, "overall"), *score_cols
        )[:10],
        "best_per_team_top10": collect_pairs(
            filter_board(leaders_df, "team_best"), *score_cols
        )[:10],
        "top_by_position": collect_pairs(
            filter_board(leaders_df, "position").where("place <= 6"),
            *score_cols,
            ["position", "place"],
        ),
        "correlation_with_value": collect_pairs(
            correlations_df, "metric", "correlation"
        ),
        "model_comparison": collect_pairs(
            valuation.read("model_comparison"), "model", "r2", "model"
        ),
        "feature_importance": collect_pairs(
            valuation.read("feature_importance"), "feature", "importance"
        ),
        "best_deals_top12": collect_pairs(
            filter_board(deals_df, "best_deals"), *gap_cols
        )[:12],
        "most_overvalued_top10": collect_pairs(
            filter_board(deals_df, "most_overvalued"), *gap_cols
        ),
        "best_deal_per_team_top15": collect_pairs(
            filter_board(deals_df, "team_best"), *gap_cols
        )[:15],
    }
    expected_rows = [
        {"panel": panel, "place": rank, "subject": subject, "value": value}
        for panel, pairs in expected.items()
        for rank, (subject, value) in enumerate(pairs, start=1)
    ]
    assert_same_rows(
        queries.valuation_extract_job(
            spark, awkward_tables, str(tmp_path), SMALL_FOREST
        ),
        expected_rows,
    )

    extract = get_latest_release(spark, str(tmp_path))
    assert set(extract.names()) == {
        *expected,
        "meta",
        "tournament_avg",
        "current_vs_projected_scatter",
    }
    assert tuple(extract.read("meta").first()) == (
        660,
        valuation.read("players").count(),
        len(teams),
    )


def test_empty_input_fits_no_models(spark, empty_tables):
    coefficients = queries.linear_value_coefficients(spark, empty_tables).collect()
    assert [tuple(row[1:]) for row in coefficients] == [(None, 0)] * 15
    comparison = queries.value_model_comparison(spark, empty_tables).collect()
    assert [tuple(row[1:]) for row in comparison] == [(0, 0, None, None, None)] * 2
    assert queries.forest_feature_importance(spark, empty_tables).isEmpty()
    assert queries.player_valuation_job(spark, empty_tables).isEmpty()
    panels = {
        row.panel
        for row in queries.valuation_extract_job(spark, empty_tables).collect()
    }
    assert panels == {"correlation_with_value", "model_comparison"}


@pytest.mark.parametrize(
    ("line", "forest", "winner"),
    [
        ((1.0, 9.0), (1.1, 9.1), "linear_regression"),
        ((1.1, 9.1), (1.1, 9.1), "random_forest"),
        ((2.0, 9.0), (1.0, 9.1), "random_forest"),
        ((None, None), (5.0, 5.0), "random_forest"),
    ],
    ids=["better", "equal", "better_only_in_euros", "unfitted"],
)
def test_best_selects_linear_model_only_if_better_on_all_metrics(
    spark, line, forest, winner
):
    schema = "is_test boolean, log_market_value double, linear_regression double, random_forest double"
    predictions_df = from_records(
        spark,
        [*zip([True, True], [1.0, 9.0], line, forest), (False, 1.0, 9.0, 1.0)],
        schema,
    )
    candidates = CandidateModels(SimpleNamespace(rows=1), None, predictions_df)
    selected = [candidates.choose(model) for model in ("best", "linear", "forest")]
    assert selected == [winner, "linear_regression", "random_forest"]
    with pytest.raises(ValueError, match="model must be"):
        candidates.choose("oracle")


@pytest.mark.parametrize("model", ["best", "linear", "forest"])
def test_projections_use_selected_model(
    spark, awkward_tables, valuation, tmp_path, model
):
    result = queries.best_model_projection_job(
        spark, awkward_tables, str(tmp_path), SMALL_FOREST, model
    ).toPandas()
    result, players = result.set_index("player_id"), fit_linear_model(awkward_tables)[
        0
    ].set_index("player_id")
    forest_pdf = (
        valuation.read("valuations").toPandas().set_index("player_id").loc[result.index]
    )
    assert result["is_test"].to_dict() == players["is_test"].to_dict()
    assert result["linear_value"].to_dict() == pytest.approx(
        np.expm1(players["predicted"]).to_dict()
    )
    assert (
        result["forest_value"].tolist()
        == forest_pdf["performance_implied_value"].tolist()
    )

    def compute_errors(prediction_col):
        actual, predicted = (
            result[result["is_test"]][col_name]
            for col_name in ("market_value_eur", prediction_col)
        )
        eur_metrics = compute_regression_metrics(actual, predicted)
        log_metrics = compute_regression_metrics(*np.log1p([actual, predicted]))
        return np.array([eur_metrics["mae"], eur_metrics["rmse"], -log_metrics["r2"]])

    is_linear = model == "linear" or (
        model == "best"
        and all(compute_errors("linear_value") < compute_errors("forest_value"))
    )
    model_name, value_col = (
        ("linear_regression", "linear_value")
        if is_linear
        else ("random_forest", "forest_value")
    )
    assert set(result["model"]) == {model_name}
    assert list(result["projected_value"]) == pytest.approx(
        list(result[value_col] * forest_pdf["age_adjustment_factor"])
    )

    release = get_latest_release(spark, str(tmp_path))
    assert [
        row.model
        for row in release.read("model_comparison").where("is_chosen").collect()
    ] == [model_name]
    assert_same_rows(
        queries.deal_boards(spark, awkward_tables, SMALL_FOREST, model),
        release.read("deal_boards"),
    )


def test_valuation_job_accepts_custom_model_and_weights(spark, awkward_tables):
    weights = {"Forward": {"score_attacking": 1}}
    result_df = queries.player_valuation_job(
        spark, awkward_tables, None, SMALL_FOREST, "linear", weights
    )
    players, _ = fit_linear_model(awkward_tables)
    implied_values = collect_as_map(
        result_df.dropna(subset="projected_value"),
        "player_id",
        "performance_implied_value",
    )
    assert implied_values == pytest.approx(
        dict(zip(players["player_id"], np.expm1(players["predicted"])))
    )
    scores = to_records(run_sql(awkward_tables, player_sql.PLAYER_VALUE_SCORES))
    attacking_scores = {
        row["player_id"]: row["score_attacking"]
        for row in scores
        if row["position"] == "Forward"
    }
    assert collect_as_map(
        result_df.dropna(subset="value_score"), "player_id", "value_score"
    ) == pytest.approx(attacking_scores)
