"""Test approximate aggregates against exact results, and forecasts against held-out years."""

import numpy as np
import pytest

from cohortlens.plans.advertising.queries import ad_cost_forecast, ad_forecast_backtest
from cohortlens.plans.appearances.queries import (
    approx_numeric_quartiles,
    approx_team_distinct_counts,
)
from cohortlens.plans.players.queries import approx_value_scores
from cohortlens.plans.players.sql import PLAYER_VALUE_SCORES
from tests.support import collect_as_map, add_row_ids, to_records, run_sql, write_tables


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error_bound(spark, tables):
    appearances_pdf = run_sql(tables, "FROM appearances").to_pandas()
    estimates = approx_numeric_quartiles(spark, tables).collect()
    assert len(estimates) == 57
    for name, count, *quartiles in estimates:
        values = np.sort(appearances_pdf[name].astype(float).loc[np.isfinite])
        assert count == len(values)
        if not count:
            assert quartiles == [None] * 3
            continue
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_approx_distinct_counts_match_exact_counts(spark, tables):
    exact_sql = """
        SELECT team, grouping(team) = 1 AS is_total, count(*), count(DISTINCT player_id), count(DISTINCT match_id)
        FROM appearances GROUP BY ROLLUP (team) HAVING team IS NOT NULL OR is_total
    """
    rows = (row.values() for row in to_records(run_sql(tables, exact_sql)))
    expected = {
        ("Total" if is_total else team, is_total): counts
        for team, is_total, *counts in rows
    }
    estimates = approx_team_distinct_counts(spark, tables).collect()
    actual = {(team, is_total): counts for team, is_total, *counts in estimates}
    # The sketches are still exact at this cardinality.
    assert actual == expected


def test_approx_value_scores_are_within_half_a_point(spark, tables):
    expected = {
        row["player_id"]: row["value_score"]
        for row in to_records(run_sql(tables, PLAYER_VALUE_SCORES))
    }
    assert collect_as_map(
        approx_value_scores(spark, tables), "player_id", "value_score"
    ) == pytest.approx(expected, abs=0.5)


def test_forecast_is_exact_for_constant_growth_rate(spark, tmp_path):
    def make_final(competition, date, cost):
        return {
            "competition": competition,
            "game_date": date,
            "cost_per_30s_ad": cost,
            "average_viewers": "1",
        }

    finals = [
        make_final("Doubling", f"1/1/{(97 + step) % 100:02d}", f"{1000 * 2**step:,}")
        for step in range(6)
    ]
    finals += [
        finals[0],
        make_final("Doubling", "1/1/1990", "0"),
        make_final("Doubling", "1/1/2030", "n/a"),
    ]
    finals += [
        make_final("Doubling", "1/1/20011", "5"),
        make_final("New", "2020", "70"),
        make_final("Free", "2020", "0"),
    ]
    tables = write_tables(tmp_path, broadcasts=add_row_ids(finals))
    forecast = sorted(map(tuple, ad_cost_forecast(spark, tables, horizon=2).collect()))
    assert forecast == [
        pytest.approx(("Doubling", 2003, 1, 64_000, 64_000, 64_000, 100, 6, 3)),
        pytest.approx(("Doubling", 2004, 2, 128_000, 128_000, 128_000, 100, 6, 3)),
        ("Free", *[None] * 7, 1),
        pytest.approx(("New", 2021, 1, 70, None, None, 0, 1, 0)),
        pytest.approx(("New", 2022, 2, 70, None, None, 0, 1, 0)),
    ]
    assert {
        row.finals_left_out
        for row in ad_forecast_backtest(spark, tables, horizon=2).collect()
    } == {4}


def test_forecast_outperforms_naive_baseline(spark, sample_tables):
    backtest_pdf = ad_forecast_backtest(spark, sample_tables).toPandas()
    assert sorted(backtest_pdf["years_ahead"]) == [1, 2, 3, 4, 5]
    assert backtest_pdf["error_pct"].mean() < backtest_pdf["naive_error_pct"].mean() / 2
    assert backtest_pdf["within_interval_pct"].mean() > 85
