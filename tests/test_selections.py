"""Tests for the report filter parameters set by dashboard drop-downs."""

from pyspark.sql.functions import col

from cohortlens.plans.league.queries import contract_search
from cohortlens.plans.seasons import sql as season_sql
from cohortlens.plans.seasons.queries import opponent_attendance
from cohortlens.plans.teams.queries import team_head_to_head
from cohortlens.plans.valuation.queries import squad_value_projection
from tests.support import assert_same_rows, add_row_ids, run_sql, write_tables


def test_opponent_attendance_filters_by_season(spark, awkward_tables):
    expected = run_sql(
        awkward_tables,
        f"FROM ({season_sql.OPPONENT_ATTENDANCE}) WHERE selection = '2024'",
    )
    assert_same_rows(
        opponent_attendance(spark, awkward_tables, selection=2024), expected
    )


def test_single_squad_projection_uses_model_trained_on_all_teams(spark, awkward_tables):
    full_df = squad_value_projection(spark, awkward_tables)
    assert_same_rows(
        squad_value_projection(spark, awkward_tables, team="big"),
        full_df.filter(col("team") == "big"),
    )


def test_opponent_named_tournament_average_is_treated_as_team(spark, tmp_path):
    goals_by_team = {"Alda": 1, "Tournament Average": 3, "Third": 8}
    rows = [
        {"player_id": team, "team": team, "goals": goals}
        for team, goals in goals_by_team.items()
    ]
    df = team_head_to_head(
        spark,
        write_tables(tmp_path, appearances=add_row_ids(rows)),
        "Alda",
        "Tournament Average",
    )
    assert df.count() == 5
    assert tuple(df.filter("metric = 'total_goals'").first()[1:]) == (
        "Alda",
        1,
        25,
        "Tournament Average",
        3,
        75,
    )


def test_contract_search_matches_literal_substring(spark, tmp_path):
    rows = [
        {"player_name": name, "position": "C"}
        for name in ("a.%b", "axxb", "A.%B", None)
    ]
    matched_df = contract_search(
        spark, write_tables(tmp_path, player_contracts=add_row_ids(rows)), "a.%", ["C"]
    )
    assert [row.player_name for row in matched_df.collect()] == ["a.%b"]
