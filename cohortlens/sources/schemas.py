"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
MONEY = DecimalType(16, 2)
DURATION = DecimalType(7, 2)


def build_schema(*column_groups: tuple[str, DataType]) -> StructType:
    """Build a schema from groups of space-separated column names that share a data type."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in column_groups
            for name in names.split()
        ]
    )


SCHEMAS = {
    # One row per player and match. In every table, row_id is a row's unique position in its source files.
    "appearances": build_schema(
        ("row_id", LONG),
        (
            "player_id match_id player_name team position nationality club_name preferred_foot",
            TEXT,
        ),
        (
            "age height_cm jersey_number market_value_eur goals assists shots shots_on_target",
            LONG,
        ),
        ("expected_goals_xg expected_assists_xa", DOUBLE),
        (
            "key_passes dribbles_attempted successful_dribbles successful_passes total_passes",
            LONG,
        ),
        ("crosses successful_crosses tackles interceptions clearances blocks", LONG),
        ("aerial_duels_won aerial_duels_lost recoveries defensive_actions", LONG),
        ("fouls_committed fouls_suffered yellow_cards red_cards offsides", LONG),
        (
            "saves clean_sheet goals_conceded penalty_saves player_of_match_awards minutes_played",
            LONG,
        ),
        (
            "pass_accuracy save_percentage distance_covered_km sprint_distance_km top_speed_kmh",
            DOUBLE,
        ),
        (
            "accelerations decelerations stamina_score player_rating performance_score",
            DOUBLE,
        ),
        (
            "offensive_contribution defensive_contribution possession_impact pressure_resistance",
            DOUBLE,
        ),
        (
            "creativity_score consistency_score clutch_performance_score tournament_rating",
            DOUBLE,
        ),
        (
            "total_goals_tournament total_assists_tournament total_minutes_tournament",
            LONG,
        ),
        ("kickoff_at received_at", INSTANT),
    ),
    # One row per televised annual final of a competition. Dates and amounts are unparsed strings.
    "broadcasts": build_schema(
        ("row_id", LONG),
        (
            "competition game game_date winning_team network cost_per_30s_ad average_viewers",
            TEXT,
        ),
        ("tv_rating", DOUBLE),
        ("attendance", LONG),
    ),
    # One row per team and season. Columns ending in _m are in millions.
    "team_seasons": build_schema(
        ("row_id", LONG),
        ("league team_name market_size", TEXT),
        ("season wins", INT),
        (
            "win_pct payroll_m ticket_revenue_m sponsorship_revenue_m media_revenue_m merch_revenue_m",
            DOUBLE,
        ),
        (
            "total_revenue_m operating_income_m avg_attendance_pct avg_ticket_price",
            DOUBLE,
        ),
    ),
    # One row per player and season.
    "player_contracts": build_schema(
        ("row_id", LONG),
        ("league player_name team_name position", TEXT),
        ("season age", INT),
        ("ppg rpg apg per salary_m", DOUBLE),
    ),
    # One XLSX file per row.
    "league_workbooks": build_schema(
        ("workbook_id", LONG), ("league file_name", TEXT), ("content", BinaryType())
    ),
    # A log of requests to a sports data service. The status is null after a timeout.
    "api_responses": build_schema(
        ("response_id", LONG),
        ("league endpoint", TEXT),
        ("fetched_at", INSTANT),
        ("status", INT),
        ("body", TEXT),
    ),
    # One JSON export of a school's games and revenue per row.
    "season_documents": build_schema(("document_id", LONG), ("school body", TEXT)),
    # The five staging feeds of the event operations mart. Rows with the same ID (first column) are exact duplicates.
    "ops_dimensions": build_schema(
        ("member_id", LONG),
        (
            "mart_table department_name department_group vendor_name vendor_category",
            TEXT,
        ),
        ("contract_amount", MONEY),
        ("gate_name zone", TEXT),
        ("max_capacity_per_hour", INT),
        ("tier_name", TEXT),
        ("face_value", MONEY),
        ("gate_id", LONG),
        ("sponsor_name category sponsorship_tier", TEXT),
    ),
    "gate_entries": build_schema(
        ("entry_id gate_id", LONG),
        ("entry_hour fans_entered", INT),
        ("avg_wait_time_minutes", DURATION),
        ("counted_at", INSTANT),
    ),
    "security_incidents": build_schema(
        ("incident_id gate_id", LONG),
        ("incident_type severity", TEXT),
        ("incident_hour", INT),
        ("response_time_minutes", DURATION),
        ("occurred_at", INSTANT),
    ),
    "ops_revenue": build_schema(
        ("record_id", LONG),
        ("mart_table", TEXT),
        ("tier_id", LONG),
        ("quantity_sold", INT),
        ("gross_revenue", MONEY),
        ("gate_id", LONG),
        ("category", TEXT),
        ("units_sold", INT),
        ("revenue", MONEY),
        ("sponsor_id", LONG),
        ("revenue_category", TEXT),
        ("amount", MONEY),
        ("booked_at", INSTANT),
    ),
    "ops_costs": build_schema(
        ("record_id", LONG),
        ("mart_table", TEXT),
        ("department_id vendor_id", LONG),
        ("workers_scheduled", INT),
        ("hours_per_worker", DURATION),
        ("hourly_rate", DecimalType(10, 2)),
        ("budgeted_amount actual_amount", MONEY),
        ("booked_at", INSTANT),
    ),
}

# Job-specific inputs whose types are defined by the caller: the IDs to fetch, and a panel of prices.
SCHEMALESS_TABLES = ("games", "athletes", "panel")

# CSV headers that differ from their column's name by more than case and punctuation.
CSV_HEADERS = {
    "broadcasts": {
        "Date": "game_date",
        "Average U.S. Viewers": "average_viewers",
        "Rating": "tv_rating",
    }
}

# Default SQL expressions for optional CSV columns. A single-competition file takes the competition from its file name.
CSV_DEFAULTS = {
    "broadcasts": {
        "competition": "url_decode(substring_index(_origin.file_name, '.csv', 1))"
    }
}
