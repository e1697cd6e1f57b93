"""Test reports against small datasets with hand-calculated, hard-coded expected values."""

import json
from decimal import Decimal as D

import pytest

from cohortlens.plans.league import queries as league
from cohortlens.plans.operations import queries as operations
from cohortlens.plans.players.queries import player_per90_rates, value_drivers
from cohortlens.plans.service import queries as service
from tests.awkward import INSTANTS
from tests.support import add_row_ids, collect_sorted, table, write_tables


@pytest.fixture(scope="module")
def event(tmp_path_factory):
    gate_cols = "member_id gate_name zone"
    tier_cols = "member_id tier_name face_value gate_id"
    sponsor_cols = "member_id sponsor_name category sponsorship_tier"
    dept_cols = "member_id department_name"
    dimensions = [
        *table(
            gate_cols,
            (1, "A", "N"),
            (2, "A", "S"),
            (3, "B" * 21, ""),
            mart_table="dim_gate",
            max_capacity_per_hour=9,
        ),
        *table(
            tier_cols,
            (10, "Club", D("99999999.99"), 1),
            (11, "Box", D("1e8"), 20),
            mart_table="dim_ticket_tier",
        ),
        *table(
            sponsor_cols,
            (20, "Zip", "Cars", "Gold"),
            (21, "Zip", "Cars", "Gold"),
            mart_table="dim_sponsor",
        ),
        *table(
            sponsor_cols,
            (22, "ace", "Food", "Gold"),
            (23, None, "Food", "Gold"),
            mart_table="dim_sponsor",
        ),
        *table(
            sponsor_cols,
            (24, "Idle", "Food", "Gold"),
            (25, "Blank", "Food", "Gold"),
            mart_table="dim_sponsor",
        ),
        *table(
            dept_cols,
            (30, "Gates"),
            (31, "Bar"),
            mart_table="dim_department",
            department_group="Ops",
        ),
        *table(
            "member_id vendor_name",
            (40, "V"),
            mart_table="dim_vendor",
            vendor_category="",
            contract_amount=D(1),
        ),
    ]
    entries = [
        (1, 1, 100, D(2)),
        (1, 1, 100, D(2)),
        (2, 1, 300, D(6)),
        (3, 1, 600, None),
        (4, 99, 5, D(1000)),
    ]
    incidents = [
        (1, 1, "Fall", D(1)),
        (1, 1, "Fall", D(1)),
        (2, 2, "Fall", D(0)),
        (3, 2, "Fall", D(1)),
    ]
    incidents += [
        (4, 1, "Fall", None),
        (5, 2, "Theft", D(5)),
        (6, 2, "Fight", D(5)),
        (7, 3, "Fall", None),
    ]
    staffing = [
        (1, 30, 40, 3, D("1.25")),
        (1, 30, 40, 3, D("1.25")),
        (2, 30, 40, 1, D(2)),
        (3, 31, 40, None, D(2)),
    ]
    deals = [
        (5, 20, D(70)),
        (5, 20, D(70)),
        (6, 21, D(-20)),
        (7, 22, D(50)),
        (8, 23, D(50)),
        (9, 25, None),
    ]
    deals += [(10, 1, D(9)), (11, 1, D(9))]
    ticket_cols = "record_id tier_id quantity_sold gross_revenue"
    concession_cols = "record_id gate_id category units_sold revenue"
    return write_tables(
        tmp_path_factory.mktemp("event"),
        ops_dimensions=dimensions,
        gate_entries=table(
            "entry_id gate_id fans_entered avg_wait_time_minutes",
            *entries,
            entry_hour=9,
        ),
        security_incidents=table(
            "incident_id gate_id incident_type response_time_minutes",
            *incidents,
            severity="Low",
            incident_hour=9,
        ),
        ops_revenue=[
            *table(
                ticket_cols,
                (1, 10, 1, D(8)),
                (2, 11, 1, D(8)),
                mart_table="fact_ticket_sales",
            ),
            *table(
                concession_cols,
                (3, 2, "", 1, D("2.50")),
                mart_table="fact_concessions_sales",
            ),
            *table(
                "record_id sponsor_id amount",
                *deals,
                mart_table="fact_sponsorship_revenue",
                revenue_category="",
            ),
            {"record_id": 12, "mart_table": "fact_staffing_cost"},
        ],
        ops_costs=table(
            "record_id department_id vendor_id workers_scheduled hours_per_worker",
            *[*staffing, (4, 30, 41, 1, D(1))],
            mart_table="fact_staffing_cost",
            hourly_rate=D("10.01"),
        ),
    )


def test_gate_scorecard(spark, event):
    assert collect_sorted(operations.gate_scorecard(spark, event), "gate_id") == [
        (1, "A", "N", 1000, 5.0, 2, 20.0, D(0), D(8)),
        (2, "A", "S", 0, None, 4, None, D("2.50"), D(0)),
        (3, "B" * 21, "", 0, None, 1, None, D(0), D(0)),
    ]


def test_incident_matrix(spark, event):
    assert collect_sorted(operations.incident_matrix(spark, event), "place") == [
        (1, "A", "Fight", "Low", 1, D(5)),
        (2, "A", "Theft", "Low", 1, D(5)),
        (3, "A", "Fall", "Low", 4, D("0.666667")),
        (4, "B" * 21, "Fall", "Low", 1, None),
    ]


def test_sponsor_revenue(spark, event):
    assert collect_sorted(operations.sponsor_revenue(spark, event), "place") == [
        (1, "Zip", "Cars", "Gold", D(50)),
        (2, "ace", "Food", "Gold", D(50)),
        (3, None, "Food", "Gold", D(50)),
        (4, "Blank", "Food", "Gold", None),
    ]


def test_staffing_cost_detail(spark, event):
    assert collect_sorted(
        operations.staffing_cost_detail(spark, event), "record_id"
    ) == [
        (1, 30, "Gates", "Ops", "V", D("37.5375"), D("57.5575")),
        (2, 30, "Gates", "Ops", "V", D("20.02"), D("57.5575")),
        (3, 31, "Bar", "Ops", "V", None, None),
    ]


def test_mart_constraint_report(spark, event):
    assert sorted(operations.mart_constraint_report(spark, event).collect()) == [
        ("dim_gate", 3, "gate_name", "length"),
        ("dim_sponsor", 23, "sponsor_name", "not_null"),
        ("dim_ticket_tier", 11, "face_value", "precision"),
        ("fact_gate_entries", 1, "entry_id", "primary_key"),
        ("fact_gate_entries", 3, "avg_wait_time_minutes", "not_null"),
        ("fact_gate_entries", 4, "avg_wait_time_minutes", "precision"),
        ("fact_security_incidents", 1, "incident_id", "primary_key"),
        ("fact_security_incidents", 4, "response_time_minutes", "not_null"),
        ("fact_security_incidents", 7, "response_time_minutes", "not_null"),
        ("fact_sponsorship_revenue", 5, "record_id", "primary_key"),
        ("fact_sponsorship_revenue", 9, "amount", "not_null"),
        ("fact_staffing_cost", 1, "record_id", "primary_key"),
        ("fact_staffing_cost", 3, "workers_scheduled", "not_null"),
    ]


def test_mart_orphan_report(spark, event):
    assert sorted(operations.mart_orphan_report(spark, event).collect()) == [
        ("dim_ticket_tier", "gate_id", 20, 1),
        ("fact_gate_entries", "gate_id", 99, 1),
        ("fact_sponsorship_revenue", "sponsor_id", 1, 2),
        ("fact_staffing_cost", "vendor_id", 41, 1),
    ]


def write_response_log(output_dir, *responses):
    rows = [
        (endpoint, INSTANTS[timestamp_idx], json.dumps(body))
        for endpoint, timestamp_idx, body in responses
    ]
    log = table("endpoint fetched_at body", *rows, league="L", status=200)
    return write_tables(output_dir, api_responses=add_row_ids(log, "response_id"))


def standings(*team_stats):
    entries = [
        {"team": team, "stats": table("name value", *stats)}
        for team, stats in team_stats
    ]
    return {
        "children": [
            {
                "name": "East",
                "children": [{"name": "North", "standings": {"entries": entries}}, {}],
            }
        ]
    }


def test_standings_flat(spark, tmp_path):
    stat_names = [
        "wins",
        "losses",
        "ties",
        "winPercent",
        "pointsFor",
        "pointsAgainst",
        "streak",
    ]
    full = (
        {"id": 1, "abbreviation": "A"},
        list(zip(stat_names, [9, 3, 1, 0.7, 300, 200, -2])),
    )
    sparse = (
        {"id": "2"},
        [
            ("wins", 5),
            ("wins", None),
            ("losses", 1),
            ("losses", 4),
            ("ties", "3"),
            ("Streak", 1),
        ],
    )
    tables = write_response_log(
        tmp_path,
        ("standings", 2, standings(full, sparse)),
        ("standings", 1, standings(full)),
    )
    assert collect_sorted(service.api_standings_flat(spark, tables), "team_id") == [
        ("L", "1", "A", "East", "North", 9, 3, 1, 0.7, 300, 200, -2),
        ("L", "2", None, "East", "North", 0, 4, 0, 0, 0, 0, None),
    ]


def test_standings_rankings(spark, tmp_path):
    rates = dict(
        zip(
            "abcdefghijkl", [0.9, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.1, 0.0]
        )
    )
    entries = [
        ({"id": key}, [("winPercent", rate), ("pointsAgainst", int(key < "l"))])
        for key, rate in rates.items()
    ]
    teams = {
        "sports": [
            {
                "leagues": [
                    {"teams": [{"team": {"id": key}} for key in (*rates, "unranked")]}
                ]
            }
        ]
    }
    tables = write_response_log(
        tmp_path, ("teams", 0, teams), ("standings", 0, standings(*entries))
    )
    ranked_df = service.standings_rankings(spark, tables)
    assert collect_sorted(
        ranked_df.select(
            "team_id", "win_pct_rank", "point_diff", "point_diff_rank", "top_ten"
        ),
        "team_id",
    ) == [
        *(
            (key, rank, -1, 2, True)
            for key, rank in zip("abcdefghijk", [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10])
        ),
        ("l", 12, 0, 1, False),
    ]


def test_squad_players_flat(spark, tmp_path):
    stats = {
        "ppg": 20,
        "rpg": 5.5,
        "apg": "many",
        "per": 18,
        "PPG": 1,
        "spg": None,
        "bpg": "x",
    }
    players = [
        {"name": 23, "position": "SG", "age": 30, "stats": stats},
        {"age": "old"},
    ]
    tables = write_response_log(
        tmp_path, ("squads/1", 0, {"team": "Tides", "season": 2025, "players": players})
    )
    assert collect_sorted(service.squad_players_flat(spark, tables), "player_no") == [
        (
            1,
            0,
            "Tides",
            2025,
            "23",
            "SG",
            30,
            20,
            5.5,
            None,
            18,
            7,
            {"PPG": 1, "spg": None, "bpg": None},
        ),
        (1, 1, "Tides", 2025, None, None, None, None, None, None, None, 0, {}),
    ]


@pytest.fixture
def contracts(tmp_path):
    rows = table(
        "player_name position team_name season age ppg salary_m",
        ("Old", "C", "Tides", 2024, 31, 50.0, 1.0),
        ("First", "C", "Tides", 2025, 30, 10.0, 20.0),
        ("Second", "PG", "Tides", 2025, 35, 10.05, 20.0),
        ("Unpaid", "C", "Herons", 2025, None, 30.0, 0.0),
        ("Unknown", None, None, 2025, 40, float("nan"), None),
        league="L",
        rpg=10.0,
        apg=20.0,
        per=30.0,
    )
    return write_tables(tmp_path, player_contracts=add_row_ids(rows)[::-1])


def test_contract_overview(spark, contracts):
    assert collect_sorted(league.contract_overview(spark, contracts), "position") == [
        ("C", False, 3, 2, 1, 30.0, 20.0, "First"),
        ("PG", False, 1, 1, 1, 10.05, 20.0, "Second"),
        ("Total", True, 5, 2, 3, pytest.approx(25.0125), 20.0, "First"),
    ]


def test_best_contract_per_team(spark, contracts):
    assert collect_sorted(
        league.best_contract_per_team(spark, contracts), "team_name"
    ) == [
        ("L", "Herons", 4, "Unpaid", "C", 0.0, 70.0, None),
        ("L", "Tides", 2, "First", "C", 20.0, 50.0, 2.5),
    ]


def test_per90_rates_use_matching_source_columns(spark, tmp_path):
    stat_cols = """goals assists expected_goals_xg expected_assists_xa shots shots_on_target key_passes successful_dribbles
        tackles interceptions clearances blocks recoveries saves fouls_committed yellow_cards"""
    rate_names = """goals assists xg xa shots shots_on_target key_passes successful_dribbles
        tackles interceptions clearances blocks recoveries saves fouls_committed cards"""
    tables = write_tables(
        tmp_path,
        appearances=table(
            stat_cols, range(16), row_id=1, player_id="p", minutes_played=45
        ),
    )
    (row,) = (
        player_per90_rates(spark, tables).drop("player_id", "minutes_played").collect()
    )
    assert row.asDict() == pytest.approx(
        {f"{name}_p90": 2 * total for total, name in enumerate(rate_names.split())}
    )


def test_value_drivers(spark, tmp_path):
    # Market values are one less than powers of ten, so they are evenly spaced after log1p.
    players = [
        ("a", "Forward", 9, 0, 30, 1.0),
        ("b", "Forward", 99, 1, 25, 3.0),
        ("c", "Defender", 999, 2, 20, 2.0),
    ]
    columns = "player_id position market_value_eur goals age player_rating"
    rows = table(
        columns, *players, ("debt", "Forward", -1, 9, 9, 9.0), minutes_played=90
    )
    drivers_df = value_drivers(
        spark, write_tables(tmp_path, appearances=add_row_ids(rows))
    )
    assert drivers_df.count() == 120
    assert collect_sorted(
        drivers_df.filter("cohort IN ('all', 'Forward') AND place <= 4"),
        "cohort",
        "place",
    ) == [
        ("Forward", "age", 2, pytest.approx(-1), 1),
        ("Forward", "goals_p90", 2, pytest.approx(1), 2),
        ("Forward", "player_rating", 2, pytest.approx(1), 3),
        ("Forward", "assists_p90", 2, None, 4),
        ("all", "age", 3, pytest.approx(-1), 1),
        ("all", "goals_p90", 3, pytest.approx(1), 2),
        ("all", "player_rating", 3, pytest.approx(0.5), 3),
        ("all", "assists_p90", 3, None, 4),
    ]
    metrics = """age assists_p90 blocks_p90 clearances_p90 clutch_performance_score consistency_score creativity_score
        distance_covered_km goals_p90 interceptions_p90 key_passes_p90 matches_played minutes_played pass_accuracy
        performance_score player_rating recoveries_p90 shots_on_target_p90 shots_p90 stamina_score
        successful_dribbles_p90 tackles_p90 xa_p90 xg_p90"""
    assert [
        row[1]
        for row in collect_sorted(drivers_df.filter("cohort = 'Goalkeeper'"), "place")
    ] == metrics.split()
