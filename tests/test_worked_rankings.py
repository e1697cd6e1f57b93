"""Test rankings and data quality checks against hand-computed literals. Each test covers ties and nulls."""

import json
from decimal import Decimal as D

import pytest

from cohortlens.plans.appearances.queries import (
    market_value_constancy,
    supplied_totals_check,
)
from cohortlens.plans.league.queries import pricing_vs_demand
from cohortlens.plans.operations import queries as operations
from cohortlens.plans.players.queries import value_score_leaderboards
from cohortlens.plans.service.queries import squad_player_lists, squad_players_flat
from tests.support import add_row_ids, collect_sorted, table, write_tables

DIMENSION_MEMBERS = [
    *table(
        "member_id gate_name zone",
        (1, "A", "North"),
        (2, "B", None),
        mart_table="dim_gate",
    ),
    *table(
        "member_id tier_name face_value",
        (10, "Club", D(900)),
        (11, None, None),
        mart_table="dim_ticket_tier",
    ),
    *table(
        "member_id department_name",
        (30, "Gates"),
        (31, "Bar"),
        mart_table="dim_department",
    ),
]


def test_ticket_revenue_by_tier(spark, tmp_path):
    sales = [
        (1, 10, 1, None),
        (4, 10, 2, D(50)),
        (4, 10, 2, D(50)),
        (3, 11, None, D(50)),
        (2, 10, -1, D(-900)),
    ]
    sales += [
        (9, 10, 1, D("50.01")),
        (5, 1, 1, D(99)),
        (6, None, 1, D(99)),
        (7, 12, 1, D(99)),
    ]
    columns = "record_id tier_id quantity_sold gross_revenue"
    revenue = table(columns, *sales, mart_table="fact_ticket_sales")
    revenue += table(columns, (8, 10, 1, D(99)), mart_table="fact_concessions_sales")
    tables = write_tables(
        tmp_path, ops_dimensions=DIMENSION_MEMBERS, ops_revenue=revenue
    )
    assert collect_sorted(
        operations.ticket_revenue_by_tier(spark, tables), "place"
    ) == [
        (9, 1, "Club", D(900), 1, D("50.01")),
        (3, 2, None, None, None, D(50)),
        (4, 3, "Club", D(900), 2, D(50)),
        (2, 4, "Club", D(900), -1, D(-900)),
        (1, 5, "Club", D(900), 1, None),
    ]


def test_gate_wait_ranking(spark, tmp_path):
    readings = [
        (1, 1, 9, 10, None),
        (5, 1, 10, 70, D("9.5")),
        (5, 1, 10, 70, D("9.5")),
        (4, 2, None, 5, D("9.5")),
    ]
    readings += [
        (6, 1, 10, None, D(12)),
        (2, 2, 8, 0, D(0)),
        (7, 10, 9, 1, D(99)),
        (8, None, 9, 1, D(99)),
    ]
    entries = table(
        "entry_id gate_id entry_hour fans_entered avg_wait_time_minutes", *readings
    )
    tables = write_tables(
        tmp_path, ops_dimensions=DIMENSION_MEMBERS, gate_entries=entries
    )
    assert collect_sorted(operations.gate_wait_ranking(spark, tables), "place") == [
        (6, 1, "A", "North", 10, None, D(12)),
        (4, 2, "B", None, None, 5, D("9.5")),
        (5, 3, "A", "North", 10, 70, D("9.5")),
        (2, 4, "B", None, 8, 0, D(0)),
        (1, 5, "A", "North", 9, 10, None),
    ]


def test_concessions_by_category(spark, tmp_path):
    sales = [
        (1, 1, "Food", 5, D(30)),
        (1, 1, "Food", 5, D(30)),
        (2, 99, "Food", -1, D(-10)),
        (3, 1, "Food", 2, None),
    ]
    sales += [
        (4, None, "beer", None, D(20)),
        (5, 1, None, 1, D(20)),
        (6, 1, "Food ", 3, None),
        (7, 1, "Z", 1, D(-1)),
    ]
    revenue = table(
        "record_id gate_id category units_sold revenue",
        *sales,
        mart_table="fact_concessions_sales",
    )
    assert collect_sorted(
        operations.concessions_by_category(
            spark, write_tables(tmp_path, ops_revenue=revenue)
        ),
        "place",
    ) == [
        (1, "Food", D(20), 6),
        (2, "beer", D(20), None),
        (3, None, D(20), 1),
        (4, "Z", D(-1), 1),
        (5, "Food ", None, 3),
    ]


def test_budget_variance(spark, tmp_path):
    rows = [
        (1, 30, D(0), D(5)),
        (2, 30, D(1), D(101)),
        (3, 31, D(100), None),
        (5, 31, D(200), D(250)),
    ]
    rows += [
        (5, 31, D(200), D(250)),
        (4, 30, D(4), D(5)),
        (6, 30, D(200), D("199.99")),
        (7, 30, D(200), D("200.01")),
    ]
    rows += [(8, 31, D(100), D("10099.99")), (9, 1, D(1), D(2)), (10, None, D(1), D(2))]
    costs = table(
        "record_id department_id budgeted_amount actual_amount",
        *rows,
        mart_table="fact_department_budget",
    )
    tables = write_tables(tmp_path, ops_dimensions=DIMENSION_MEMBERS, ops_costs=costs)
    assert collect_sorted(operations.budget_variance(spark, tables), "place") == [
        (8, 1, "Bar", D(100), D("10099.99"), D("9999.99"), D("9999.99")),
        (4, 2, "Gates", D(4), D(5), D(1), D(25)),
        (5, 3, "Bar", D(200), D(250), D(50), D(25)),
        (7, 4, "Gates", D(200), D("200.01"), D("0.01"), D("0.01")),
        (6, 5, "Gates", D(200), D("199.99"), D("-0.01"), D("-0.01")),
        (1, 6, "Gates", D(0), D(5), D(5), None),
        (2, 7, "Gates", D(1), D(101), D(100), None),
        (3, 8, "Bar", D(100), None, None, None),
    ]


def test_value_score_leaderboards(spark, tmp_path):
    """Scored on goals alone, the ten forwards get 100, 90, ... 10 and the eight defenders 100, 87.5, ... 12.5."""
    goals = (
        {f"f{n}": 10 - n for n in range(10)}
        | {f"d{n}": 10 - n for n in range(8)}
        | {"f3": 8, "g0": 99}
    )
    teams = {
        "f0": "Otters",
        "f1": "Otters",
        "f2": "Tides",
        "f3": "Tides",
        "d7": "Herons",
        "g0": "Keepers",
    }
    positions = {"f": "Forward", "d": "Defender", "g": "Goalkeeper"}
    rows = [
        (key, key.upper(), teams.get(key), positions[key[0]], count)
        for key, count in reversed(goals.items())
    ]
    appearances = add_row_ids(
        table("player_id player_name team position goals", *rows, minutes_played=90)
    )
    weights = dict.fromkeys(["Forward", "Defender"], {"goals_p90": 1})
    boards = (
        value_score_leaderboards(
            spark, write_tables(tmp_path, appearances=appearances), weights
        )
        .toArrow()
        .to_pylist()
    )

    def get_board_rows(name, *columns):
        return sorted(
            tuple(row[column] for column in columns)
            for row in boards
            if row["board"] == name
        )

    assert get_board_rows("overall", "place", "player_id", "value_score") == [
        *[
            (1, "d0", 100),
            (2, "f0", 100),
            (3, "f1", 90),
            (4, "d1", 87.5),
            (5, "d2", 75),
            (6, "f2", 75),
            (7, "f3", 75),
        ],
        *[
            (8, "d3", 62.5),
            (9, "f4", 60),
            (10, "d4", 50),
            (11, "f5", 50),
            (12, "f6", 40),
            (13, "d5", 37.5),
        ],
        *[(14, "f7", 30), (15, "d6", 25)],
    ]
    assert get_board_rows("position", "player_id", "place") == [
        *[
            ("d0", 1),
            ("d1", 2),
            ("d2", 3),
            ("d3", 4),
            ("d4", 5),
            ("d5", 6),
            ("d6", 7),
            ("d7", 8),
        ],
        *[
            ("f0", 1),
            ("f1", 2),
            ("f2", 3),
            ("f3", 4),
            ("f4", 5),
            ("f5", 6),
            ("f6", 7),
            ("f7", 8),
        ],
    ]
    assert get_board_rows("team_best", "place", "label") == [
        (1, "F0 (Otters)"),
        (2, "F2 (Tides)"),
        (3, "D7 (Herons)"),
    ]
    assert get_board_rows("overall", "place", "label")[:2] == [
        (1, None),
        (2, "F0 (Otters)"),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [("a", 5), ("a", 5), ("a", None), ("b", 5), (None, 1), (None, 2)],
            [(1, 2, True)],
        ),
        ([("a", 5), ("b", None)], [(0, 1, False), (1, 1, False)]),
        (
            [("a", 5), ("A", 6), ("b", 0), ("b", 1), ("b", 0)],
            [(1, 2, False), (2, 1, False)],
        ),
    ],
)
def test_market_value_constancy(spark, tmp_path, values, expected):
    tables = write_tables(
        tmp_path, appearances=add_row_ids(table("player_id market_value_eur", *values))
    )
    assert (
        collect_sorted(market_value_constancy(spark, tables), "distinct_values")
        == expected
    )


def test_supplied_totals_check(spark, tmp_path):
    columns = "player_id goals total_goals_tournament assists total_assists_tournament minutes_played"
    rows = [
        ("a", 1, None, 1, 9, 90),
        ("a", 1, 2, 0, 1, 90),
        ("a", None, 7, 0, 1, 0),
        ("b", None, 0, None, None, 45),
    ]
    rows += [
        ("c", 2, 4, 1, 1, 45),
        ("c", 2, 4, 1, 1, 45),
        ("d", 3, None, 2, 2, 90),
        (None, 1, 1, 1, 1, 90),
    ]
    tables = write_tables(
        tmp_path,
        appearances=add_row_ids(table(columns, *rows, total_minutes_tournament=90))[
            ::-1
        ],
    )
    assert collect_sorted(supplied_totals_check(spark, tables), "measure") == [
        ("assists", 4, 1, 25),
        ("goals", 4, 3, 75),
        ("minutes", 4, 2, 50),
    ]


def test_pricing_vs_demand(spark, tmp_path):
    latest_season_rows = [
        (90, 40),
        (70, 80),
        (80, 20),
        (90, 60),
        (70, 60),
        (None, 100),
        (80, float("nan")),
    ]
    seasons = table(
        "avg_attendance_pct avg_ticket_price", *latest_season_rows, season=2025
    )
    seasons += table(
        "season avg_attendance_pct avg_ticket_price", (2024, 1, 999), (None, 1, 999)
    )
    signals_df = pricing_vs_demand(
        spark, write_tables(tmp_path, team_seasons=add_row_ids(seasons))
    )
    assert collect_sorted(
        signals_df.select(
            "row_id", "mean_attendance_pct", "mean_ticket_price", "signal"
        ),
        "row_id",
    ) == [
        (1, 80, 60, "room_to_raise"),
        (2, 80, 60, "overpriced"),
        *[(3, 80, 60, "in_line"), (4, 80, 60, "in_line"), (5, 80, 60, "in_line")],
        *[(6, 80, 60, None), (7, 80, 60, None)],
    ]


def test_squad_player_lists(spark, tmp_path):
    rows = [
        ("zed", "PG", 8, None),
        ("Bo", "SG", 8.1, 21),
        (None, "PG", 30, 5),
        ("Al", "pg", 9, 21),
    ]
    rows += [("Bo", "SG", 12, "best"), ("Éa", "PG", "20", 3)]
    players = [
        {"name": name, "position": position, "stats": {"ppg": ppg, "per": per}}
        for name, position, ppg, per in rows
    ]
    squads = [
        {"team": "Otters", "players": players},
        {"players": [{"stats": {"ppg": None, "tag": "x", "PER": 1}}]},
        {},
    ]
    responses = table(
        "body",
        *zip(map(json.dumps, squads)),
        league="a",
        endpoint="squads/1",
        status=200,
    )
    tables = write_tables(tmp_path, api_responses=add_row_ids(responses, "response_id"))
    assert collect_sorted(squad_player_lists(spark, tables), "response_id") == [
        (
            1,
            "Otters",
            6,
            ["Bo", "Al", "Bo"],
            ["Bo", "Bo", "zed", "Éa"],
            "zed",
            "Éa",
            21,
            "Bo",
        ),
        (2, None, 1, [], [], None, None, None, None),
        (3, None, 0, [], [], None, None, None, None),
    ]
    stats_df = (
        squad_players_flat(spark, tables)
        .filter("response_id = 2")
        .select("stat_count", "other_stats")
    )
    assert stats_df.collect() == [(3, {"tag": None, "PER": 1})]
