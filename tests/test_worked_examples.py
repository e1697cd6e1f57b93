"""Test business rules against hand-computed values to catch bugs shared by the Spark and DuckDB implementations."""

import json
from decimal import Decimal

import pytest

from cohortlens.plans.advertising.queries import ad_key_facts
from cohortlens.plans.operations.queries import total_event_revenue
from cohortlens.plans.players.queries import (
    player_per90_rates,
    player_value_scores,
    position_percentiles,
)
from cohortlens.plans.seasons.queries import opponent_attendance, season_dashboard_job
from cohortlens.plans.service.queries import api_rosters_flat
from cohortlens.plans.teams.queries import team_rollup
from tests.awkward import INSTANTS
from tests.support import column, collect_as_map, add_row_ids, write_tables


@pytest.fixture
def matches(tmp_path):
    return lambda *rows: write_tables(tmp_path, appearances=add_row_ids(rows)[::-1])


def test_rates_divide_totals_by_total_minutes(spark, matches):
    tables = matches(
        {"player_id": "booked", "minutes_played": 170, "yellow_cards": 1},
        {"player_id": "booked", "minutes_played": 10, "red_cards": 1},
        {"player_id": "booked", "goals": 1},
        {"player_id": "unused", "minutes_played": 0, "yellow_cards": 1},
    )
    rates = {
        row.player_id: (row.goals_p90, row.cards_p90)
        for row in player_per90_rates(spark, tables).collect()
    }
    assert rates == {"booked": (0.5, 1.5), "unused": (0, 0)}


def test_equal_rates_tie_despite_floating_point_error(spark, matches):
    appearances = [
        ("split", 0.1, 45),
        ("split", 0.2, 45),
        ("whole", 0.3, 90),
        ("brief", 0.1, 30),
        ("best", 0.31, 90),
    ]
    rows = (
        {
            "player_id": player_id,
            "position": "Forward",
            "expected_goals_xg": xg,
            "minutes_played": minutes,
        }
        for player_id, xg, minutes in appearances
    )
    ranked_df = position_percentiles(spark, matches(*rows)).filter("metric = 'xg_p90'")
    assert collect_as_map(ranked_df, "player_id", "percentile") == {
        "split": 50,
        "whole": 50,
        "brief": 50,
        "best": 100,
    }


def test_scores_weight_categories_by_position(spark, matches):
    base_stats = {"minutes_played": 90, "pass_accuracy": 0.8, "stamina_score": 70}
    tables = matches(
        {"player_id": "scorer", "position": "Forward", "goals": 1, **base_stats},
        {"player_id": "other", "position": "Forward", **base_stats},
        {"player_id": "lone", "position": "Defender", **base_stats},
        {
            "player_id": "sure",
            "position": "Goalkeeper",
            "saves": 3,
            "save_percentage": 1.0,
            **base_stats,
        },
        {
            "player_id": "busy",
            "position": "Goalkeeper",
            "saves": 5,
            "save_percentage": 0.5,
            **base_stats,
        },
        {"player_id": "misspelled", "position": "forward", **base_stats},
    )
    # Two tied players share the 75th percentile. Otherwise one gets the 100th and the other the 50th.
    expected = {
        "scorer": 0.45 * 80 + 0.55 * 75,
        "other": 0.45 * 70 + 0.55 * 75,
        "lone": 100,
        "sure": 0.55 * 100 + 0.45 * 75,
        "busy": 0.55 * 50 + 0.45 * 75,
        "misspelled": None,
    }
    assert collect_as_map(
        player_value_scores(spark, tables), "player_id", "value_score"
    ) == pytest.approx(expected)


def test_max_score_is_exactly_100(spark, matches):
    base_stats = {"pass_accuracy": 0.8, "stamina_score": 70, "save_percentage": 0.5}
    positions = ("Goalkeeper", "Defender", "Midfielder", "Forward")
    tables = matches(
        *(
            {"player_id": position, "position": position, **base_stats}
            for position in positions
        )
    )
    assert (
        column(player_value_scores(spark, tables), "value_score", "position")
        == [100] * 4
    )


def test_team_rollup_counts_player_once_under_first_non_null_team(spark, matches):
    tables = matches(
        {"player_id": "mover", "goals": 1, "player_rating": 6},
        {
            "player_id": "mover",
            "team": "Old",
            "goals": 1,
            "player_rating": 6,
            "market_value_eur": 5,
        },
        {
            "player_id": "mover",
            "team": "New",
            "goals": 1,
            "player_rating": 6,
            "market_value_eur": 9,
        },
        {
            "player_id": "debutant",
            "team": "Old",
            "player_rating": 10,
            "market_value_eur": 2,
        },
    )
    (team,) = team_rollup(spark, tables).collect()
    assert (
        team.team,
        team.total_goals,
        team.total_market_value_eur,
        team.avg_player_rating,
    ) == ("Old", 3, 7, 8)


def test_first_and_last_ad_costs_are_selected_by_date(spark, tmp_path):
    prices = {
        "1/1/2001": "1,000",
        "1/1/99": "200",
        "1/1/2000": "100",
        "1/1/2002": "500",
    }
    broadcasts = [
        {"game_date": date, "cost_per_30s_ad": cost, "average_viewers": "1"}
        for date, cost in prices.items()
    ]
    facts = ad_key_facts(
        spark, write_tables(tmp_path, broadcasts=add_row_ids(broadcasts))
    ).first()
    assert (facts.first_year, facts.first_cost, facts.last_cost, facts.growth_pct) == (
        1999,
        200,
        500,
        150,
    )


def test_total_revenue_is_null_when_revenue_stream_has_no_records(spark, tmp_path):
    sale = {
        "record_id": 1,
        "mart_table": "fact_ticket_sales",
        "gross_revenue": Decimal("10.10"),
        "amount": 99,
    }
    refund = {"record_id": 2, "mart_table": "fact_concessions_sales", "revenue": -3}
    totals = total_event_revenue(
        spark, write_tables(tmp_path, ops_revenue=[sale, sale, refund])
    ).first()
    assert tuple(totals) == (Decimal("10.10"), -3, None, None)


def test_ignores_failed_responses_and_drops_rosters_with_missing_player_id(
    spark, tmp_path
):
    def make_response(team, time_index, status, *players):
        body = json.dumps({"athletes": [{"items": players}]})
        return {
            "endpoint": f"teams/{team}/roster",
            "fetched_at": INSTANTS[time_index],
            "status": status,
            "body": body,
        }

    responses = [
        make_response("kept", 1, 200, {"id": "007"}),
        make_response("kept", 0, 200, {"id": "stale"}),
        make_response("kept", 2, 500, {"id": "failed"}),
        make_response("voided", 0, 200, {"id": "old"}),
        make_response("voided", 1, 200, {"id": "new"}, {"fullName": "No Id"}),
    ]
    rosters_df = api_rosters_flat(
        spark,
        write_tables(tmp_path, api_responses=add_row_ids(responses, "response_id")),
    )
    assert [
        (row.team_id, row.player_id, row.college, row.age)
        for row in rosters_df.collect()
    ] == [("kept", "007", "", None)]


def test_opponents_sort_alphabetically_and_empty_export_returns_zeros(spark, tmp_path):
    expected_order = ["al z", "alda", "Alda", "Álda", "bree", "Zed", None]
    games = [{"opponent": opponent} for opponent in reversed(expected_order)]
    documents = add_row_ids(
        [{"body": json.dumps({"raw": {"games": games}})}, {"body": "{}"}], "document_id"
    )
    tables = write_tables(tmp_path, season_documents=documents)

    attendance_df = opponent_attendance(spark, tables)
    assert column(attendance_df.filter("document_id = 1"), "opponent", "place") == [
        *expected_order,
        "Total",
    ]
    assert list(map(tuple, attendance_df.filter("document_id = 2").collect())) == [
        (2, "all", 1, "Total", True, 0, 0)
    ]
    kpis = season_dashboard_job(spark, tables).filter("document_id = 2").first()
    assert tuple(kpis[3:]) == (0, 0, 0, 0, 0, "$0", "$0", "0.0%")
