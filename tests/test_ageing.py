"""Test the age curve model on synthetic panel data with known coefficients."""

import math
import random

import pytest

from cohortlens.functions.literals import from_records
from cohortlens.plans.league.queries import age_curve_panel_job
from cohortlens.sources.release import get_latest_release
from tests.support import collect_as_map, add_row_ids, write_tables

PANEL_SCHEMA = "player string, season int, age int, performance double, price double"
AGE_FACTORS = {
    "under 21": 1.3,
    "21 to 23": 1.1,
    "24 to 29": 1.0,
    "30 to 32": 0.8,
    "33 and over": 0.6,
}


def factor(age):
    return list(AGE_FACTORS.values())[
        (age >= 21) + (age >= 24) + (age >= 30) + (age >= 33)
    ]


def next_price(age, performance, price):
    return 2 * factor(age) * price**0.9 * math.exp(0.02 * performance)


def make_panel_rows():
    """Yield four seasons per player that follow ``next_price`` exactly, except that final-season prices are doubled."""
    rng = random.Random(3)
    for player in range(60):
        price = rng.uniform(1, 50)
        for season in range(2022, 2026):
            age = 17 + player % 20 + season - 2022
            performance = rng.uniform(0, 30)
            yield f"p{player}", season, age, performance, price * (
                2 if season == 2025 else 1
            )
            price = next_price(age, performance, price)


def test_recovers_true_coefficients_despite_shift_in_test_season(spark, tmp_path):
    forecasts = age_curve_panel_job(
        spark, {}, str(tmp_path), from_records(spark, make_panel_rows(), PANEL_SCHEMA)
    ).collect()
    expected_splits = {(2022, "train"), (2023, "train"), (2024, "test"), (2025, "open")}
    assert {(row.season, row.split) for row in forecasts} == expected_splits
    for row in forecasts:
        assert row.predicted_price == pytest.approx(
            next_price(row.age, row.performance, row.price)
        )
        assert row.learned_age_factor == pytest.approx(factor(row.age))

    release = get_latest_release(spark, str(tmp_path))
    factors_df = release.read("age_factors")
    assert collect_as_map(factors_df, "age_band", "learned_factor") == pytest.approx(
        AGE_FACTORS
    )
    assert collect_as_map(factors_df, "fixed_factor", "training_rows") == {
        1.12: 21,
        1.06: 18,
        1.0: 36,
        0.9: 18,
        0.78: 27,
    }
    intercepts = {
        f"age {band}": math.log(2 * value) for band, value in AGE_FACTORS.items()
    }
    coefficients = collect_as_map(release.read("coefficients"), "term", "coefficient")
    assert coefficients == pytest.approx(
        {"log_price": 0.9, "performance": 0.02, **intercepts}
    )

    metrics = {row.method: row for row in release.read("test_errors").collect()}
    test_rows = [row for row in forecasts if row.split == "test"]
    assert (metrics["learned"].test_rows, metrics["learned"].mean_log_error) == (
        60,
        pytest.approx(math.log(2)),
    )
    absolute_errors = [abs(row.heuristic_price - row.next_price) for row in test_rows]
    assert metrics["fixed_factors"].mae == pytest.approx(sum(absolute_errors) / 60)
    assert collect_as_map(
        release.read("projections"), "player", "projected_season"
    ) == {f"p{n}": 2026 for n in range(60)}


def test_handles_season_gaps_duplicates_and_invalid_rows(spark, tmp_path):
    contracts = [
        ("a", "Ada", 2022, 20, 0.0),
        ("a", "Ada", 2022, 20, 10.0),
        ("a", "Ada", 2022, 20, 99.0),
        ("a", "Ada", 2023, 21, 20.0),
        ("a", "Ada", 2024, None, 30.0),
        ("a", "Ada", 2025, 24, 40.0),
        ("b", "Ada", 2023, 32, 50.0),
        ("b", "Ada", 2024, 33, math.inf),
        ("b", "Ada", 2024, 33, 100.0),
        ("b", None, 2024, 33, 1.0),
    ]
    columns = ("league", "player_name", "season", "age", "salary_m")
    stats = dict.fromkeys("ppg rpg apg per".split(), 1)
    tables = write_tables(
        tmp_path,
        player_contracts=add_row_ids(
            dict(zip(columns, row)) | stats for row in contracts
        ),
    )
    for _ in range(2):
        assert sorted(
            age_curve_panel_job(spark, tables, f"{tmp_path}/out").collect()
        ) == [
            (2, "a", "Ada", 2022, 20, 10, 20, "train", None, None, pytest.approx(11.2)),
            (
                4,
                "a",
                "Ada",
                2023,
                21,
                20,
                None,
                "open",
                None,
                None,
                pytest.approx(21.2),
            ),
            (6, "a", "Ada", 2025, 24, 40, None, "open", None, None, 40),
            (7, "b", "Ada", 2023, 32, 50, 100, "test", None, None, 45),
            (9, "b", "Ada", 2024, 33, 100, None, "open", None, None, 78),
        ]


def test_rejects_panel_without_price_column(spark, tmp_path):
    (tmp_path / "values.csv").write_text(
        "Player,Season,Age,Performance\nAda,2024,20,7\n"
    )
    with pytest.raises(ValueError, match="lacks the columns price"):
        age_curve_panel_job(spark, {"panel": tmp_path / "values.csv"})
