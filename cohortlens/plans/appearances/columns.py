"""Column groups for the ``appearances`` table."""

POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")

# Player attributes, denormalised onto every row.
LABEL_COLUMNS = (
    "player_name",
    "team",
    "position",
    "nationality",
    "club_name",
    "preferred_foot",
)
IDENTITY_COLUMNS = (
    *LABEL_COLUMNS,
    "age",
    "height_cm",
    "jersey_number",
    "market_value_eur",
)

CATEGORICAL_COLUMNS = ("position", "team", "nationality", "club_name", "preferred_foot")

# Additive per-match statistics, aggregated by sum.
MATCH_COUNTS = (
    "goals",
    "assists",
    "shots",
    "shots_on_target",
    "expected_goals_xg",
    "expected_assists_xa",
    "key_passes",
    "dribbles_attempted",
    "successful_dribbles",
    "successful_passes",
    "total_passes",
    "crosses",
    "successful_crosses",
    "tackles",
    "interceptions",
    "clearances",
    "blocks",
    "aerial_duels_won",
    "aerial_duels_lost",
    "recoveries",
    "defensive_actions",
    "fouls_committed",
    "fouls_suffered",
    "yellow_cards",
    "red_cards",
    "offsides",
    "saves",
    "clean_sheet",
    "goals_conceded",
    "penalty_saves",
)
SUMMED_COLUMNS = (*MATCH_COUNTS, "player_of_match_awards", "minutes_played")

# Percentages, physical metrics and supplier ratings, aggregated by mean.
AVERAGED_COLUMNS = (
    "pass_accuracy",
    "save_percentage",
    "distance_covered_km",
    "sprint_distance_km",
    "top_speed_kmh",
    "accelerations",
    "decelerations",
    "stamina_score",
    "player_rating",
    "performance_score",
    "offensive_contribution",
    "defensive_contribution",
    "possession_impact",
    "pressure_resistance",
    "creativity_score",
    "consistency_score",
    "clutch_performance_score",
    "tournament_rating",
)

# Maps each measure to its (per-match column, supplier total column).
SUPPLIED_TOTALS = {
    "goals": ("goals", "total_goals_tournament"),
    "assists": ("assists", "total_assists_tournament"),
    "minutes": ("minutes_played", "total_minutes_tournament"),
}
