"""Schemas for each endpoint's JSON documents, and transformations that flatten them into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    size,
    sort_array,
)

from cohortlens.functions.nested import (
    filter_and_extract_field,
    array_max_by,
    last_named_value,
    drop_map_keys,
)
from cohortlens.functions.variant import (
    array_elements,
    entries,
    integer,
    json_text,
    number,
    text,
)
from cohortlens.operators.documents import (
    JsonField,
    flatten_records,
    get_schema_paths,
    read_fields,
    read_records,
)
from cohortlens.plans.service.responses import current, parse_valid_responses

EMPTY_TEXT = "''"

TEAMS_PATH = "$.sports[0].leagues[0].teams"
TEAM_FIELDS = {
    "team_id": JsonField("$.team.id"),
    "abbreviation": JsonField("$.team.abbreviation"),
    "display_name": JsonField("$.team.displayName"),
    "short_name": JsonField("$.team.shortDisplayName"),
    "location": JsonField("$.team.location"),
    "nickname": JsonField("$.team.name"),
    "color": JsonField("$.team.color", default=EMPTY_TEXT),
    "logo_url": JsonField("$.team.logos[0].href", default=EMPTY_TEXT),
}

STANDING_FIELDS = {
    "team_id": JsonField("$.team.id"),
    "team_abbr": JsonField("$.team.abbreviation"),
}
STAT_FIELDS = {"name": JsonField("$.name"), "value": JsonField("$.value", number)}
# Output column -> (statistic name in the API, default value if missing).
STANDING_STATS = {
    "wins": ("wins", 0.0),
    "losses": ("losses", 0.0),
    "ties": ("ties", 0.0),
    "win_pct": ("winPercent", 0.0),
    "points_for": ("pointsFor", 0.0),
    "points_against": ("pointsAgainst", 0.0),
    "streak": ("streak", None),
}

ROSTER_ENDPOINT_PATTERN = r"\Ateams/([^/]+)/roster\z"
ROSTER_PLAYER_FIELDS = {
    "player_id": JsonField("$.id"),
    "full_name": JsonField("$.fullName", default=EMPTY_TEXT),
    "position": JsonField("$.position.abbreviation", default=EMPTY_TEXT),
    "jersey": JsonField("$.jersey", default=EMPTY_TEXT),
    "age": JsonField("$.age", integer),
    "experience": JsonField("$.experience.years", integer),
    "college": JsonField("$.college.name", default=EMPTY_TEXT),
}

SQUAD_FIELDS = {"team": JsonField("$.team"), "season": JsonField("$.season", integer)}
SQUAD_STATS = ("ppg", "rpg", "apg", "per")
SQUAD_PLAYER_FIELDS = {
    "name": JsonField("$.name"),
    "position": JsonField("$.position"),
    "age": JsonField("$.age", integer),
    **{stat: JsonField(f"$.stats.{stat}", number) for stat in SQUAD_STATS},
}
SQUAD_PLAYER_FIELDS_WITH_STATS = {
    **SQUAD_PLAYER_FIELDS,
    "stats": JsonField("$.stats", entries),
}
HIGH_SCORING_PPG = 8
GUARD_POSITIONS = ("SG", "PG")

EVENT_FIELDS = {
    "event_id": JsonField("$.id"),
    "event_date": JsonField("$.date"),
    "event_name": JsonField("$.name"),
    "status_json": JsonField("$.status", json_text),
    "competitions_json": JsonField("$.competitions", json_text),
}

_NAME_FIELDS = {"name": JsonField("$.name")}
_STANDINGS_ARRAY_PATHS = ("$.children", "$.children", "$.standings.entries")

# All JSON paths read from each document type.
TEAMS_JSON_PATHS = get_schema_paths(TEAM_FIELDS, TEAMS_PATH)
STANDINGS_JSON_PATHS = (
    *get_schema_paths(_NAME_FIELDS, *_STANDINGS_ARRAY_PATHS[:1]),
    *get_schema_paths(_NAME_FIELDS, *_STANDINGS_ARRAY_PATHS[:2]),
    *get_schema_paths(STANDING_FIELDS, *_STANDINGS_ARRAY_PATHS),
    *get_schema_paths(STAT_FIELDS, *_STANDINGS_ARRAY_PATHS, "$.stats"),
)
ROSTER_JSON_PATHS = get_schema_paths(ROSTER_PLAYER_FIELDS, "$.athletes", "$.items")
SQUAD_JSON_PATHS = (
    *get_schema_paths(SQUAD_FIELDS),
    *get_schema_paths(SQUAD_PLAYER_FIELDS_WITH_STATS, "$.players"),
)
SCOREBOARD_JSON_PATHS = get_schema_paths(EVENT_FIELDS, "$.events")
JSON_PATHS = (
    *TEAMS_JSON_PATHS,
    *STANDINGS_JSON_PATHS,
    *ROSTER_JSON_PATHS,
    *SQUAD_JSON_PATHS,
    *SCOREBOARD_JSON_PATHS,
)


def teams(responses: DataFrame) -> DataFrame:
    """Return each league's current teams, read from the first league of the first sport in its document."""
    return flatten_records(
        current(responses.filter("endpoint = 'teams'"), TEAMS_JSON_PATHS),
        TEAMS_PATH,
        ["league"],
        TEAM_FIELDS,
    )


def flatten_standings_entries(
    documents: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten standings documents to one row per entry. For duplicate statistic names, the last value is used."""
    stats = (
        coalesce(last_named_value("stats", name), lit(default)).alias(column)
        for column, (name, default) in STANDING_STATS.items()
    )
    return (
        documents.selectExpr(
            "*", f"explode({array_elements('document', '$.children')}) AS upper"
        )
        .selectExpr("*", f"{text('upper', '$.name')} AS conference")
        .selectExpr("*", f"explode({array_elements('upper', '$.children')}) AS lower")
        .selectExpr("*", f"{text('lower', '$.name')} AS division")
        .selectExpr(
            "*", f"explode({array_elements('lower', '$.standings.entries')}) AS entry"
        )
        .selectExpr(
            "*",
            *read_fields("entry", STANDING_FIELDS),
            f"{read_records('entry', '$.stats', STAT_FIELDS)} AS stats",
        )
        .select(
            "league",
            *STANDING_FIELDS,
            "conference",
            "division",
            *stats,
            *passthrough_columns,
        )
    )


def standings(responses: DataFrame) -> DataFrame:
    """Return each league's current standings."""
    return flatten_standings_entries(
        current(responses.filter("endpoint = 'standings'"), STANDINGS_JSON_PATHS)
    )


def filter_roster_responses(responses: DataFrame) -> DataFrame:
    """Filter to roster responses and extract the requested ``team_id`` from the endpoint."""
    team_id = regexp_extract("endpoint", ROSTER_ENDPOINT_PATTERN, 1)
    return (
        responses.filter("startswith(endpoint, 'teams/')")
        .withColumn("team_id", team_id)
        .filter("team_id != ''")
    )


def roster_documents(responses: DataFrame) -> DataFrame:
    """Return each team's current ``players`` and error code (``flaw``): 'too_large', 'player_without_id' or null."""
    players_expr = f"flatten(transform({array_elements('document', '$.athletes')}, unit -> {array_elements('unit', '$.items')}))"
    error_expr = f"""CASE WHEN document IS NULL THEN 'too_large'
        WHEN exists(players, player -> {text("player", "$.id")} IS NULL) THEN 'player_without_id' END"""
    return (
        current(filter_roster_responses(responses), ROSTER_JSON_PATHS)
        .selectExpr("league", "team_id", "document", f"{players_expr} AS players")
        .selectExpr("league", "team_id", "players", f"{error_expr} AS flaw")
    )


def flatten_roster_players(documents: DataFrame) -> DataFrame:
    """Flatten the valid rosters from :func:`roster_documents` to one row per player."""
    # Use IF rather than a filter: predicate pushdown would evaluate the players array expression twice.
    players = documents.selectExpr(
        "league", "team_id", "explode(IF(flaw IS NULL, players, NULL)) AS player"
    )
    return players.selectExpr(
        "league", "team_id", *read_fields("player", ROSTER_PLAYER_FIELDS)
    )


def rosters(responses: DataFrame) -> DataFrame:
    """Return each team's current players."""
    return flatten_roster_players(roster_documents(responses))


def _parse_squads(responses: DataFrame) -> DataFrame:
    squads = parse_valid_responses(
        responses.filter("startswith(endpoint, 'squads/')"), SQUAD_JSON_PATHS
    )
    return squads.selectExpr(
        "response_id", "document", *read_fields("document", SQUAD_FIELDS)
    )


def flatten_squad_players(responses: DataFrame) -> DataFrame:
    """Flatten squad responses to one row per player. Statistics without a dedicated column go in ``other_stats``."""
    return (
        flatten_records(
            _parse_squads(responses),
            "$.players",
            ["response_id", *SQUAD_FIELDS],
            SQUAD_PLAYER_FIELDS_WITH_STATS,
            "player_no",
        )
        .withColumn("others", drop_map_keys("stats", SQUAD_STATS))
        .selectExpr(
            "response_id",
            "player_no",
            *SQUAD_FIELDS,
            *SQUAD_PLAYER_FIELDS,
            "size(stats) AS stat_count",
            f"transform_values(others, (name, value) -> {number('value', '$')}) AS other_stats",
        )
    )


def build_squad_lists(responses: DataFrame) -> DataFrame:
    """Return the high scorers, guards, first and last players, and most efficient player per squad response."""
    players = col("players")
    guards = filter_and_extract_field(
        players, lambda player: player["position"].isin(*GUARD_POSITIONS), "name"
    )
    return (
        _parse_squads(responses)
        .selectExpr(
            "response_id",
            "team",
            f"{read_records('document', '$.players', SQUAD_PLAYER_FIELDS)} AS players",
        )
        .withColumn("best", array_max_by(players, "per"))
        .select(
            "response_id",
            "team",
            size(players).alias("player_count"),
            filter_and_extract_field(
                players, lambda player: player["ppg"] > HIGH_SCORING_PPG, "name"
            ).alias("high_scorers"),
            sort_array(guards).alias("guards"),
            expr("try_element_at(players, 1).name AS first_player"),
            expr("try_element_at(players, -1).name AS last_player"),
            expr("best.per AS best_per"),
            expr("best.name AS best_per_player"),
        )
    )


def scoreboard_events(responses: DataFrame) -> DataFrame:
    """Flatten scoreboard responses to one row per game, with nested fields as JSON and empty strings as null."""
    scoreboards = parse_valid_responses(
        responses.filter("endpoint = 'scoreboard'"), SCOREBOARD_JSON_PATHS
    )
    events = flatten_records(
        scoreboards,
        "$.events",
        ["response_id", "league"],
        EVENT_FIELDS,
        position="event_no",
    )
    return events.select("response_id", "event_no", "league", *EVENT_FIELDS).replace(
        "", None, list(EVENT_FIELDS)
    )
