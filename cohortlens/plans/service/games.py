"""Deduplicate overlapping scoreboard responses into one typed row per game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cohortlens.functions.variant import boolean, array_elements, long
from cohortlens.operators.documents import (
    JsonField,
    get_schema_paths,
    read_fields,
    read_records,
)
from cohortlens.operators.ranking import first_per_group
from cohortlens.operators.rollup import join_summary, summarise
from cohortlens.plans.service.reports import TEAM_KEY
from cohortlens.plans.service.responses import FAILURE_COLUMNS, judged, newest_first

SIDES = ("home", "away")

GAME_FIELDS = {
    "event_id": JsonField("$.id"),
    "date": JsonField("$.date"),
    "completed": JsonField("$.status.completed", boolean, default="false"),
    "attendance": JsonField("$.competitions[0].attendance", long),
}
COMPETITOR_FIELDS = {
    "id": JsonField("$.id"),
    "side": JsonField("$.homeAway"),
    "score": JsonField("$.score"),
}
COMPETITORS_PATH = "$.competitions[0].competitors"
JSON_PATHS = (
    *get_schema_paths(GAME_FIELDS, "$.events"),
    *get_schema_paths(COMPETITOR_FIELDS, "$.events", COMPETITORS_PATH),
)

_GAME_DATE_EXPR = (
    r"try_cast(regexp_extract(date, r'\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})') AS date)"
)
_RESULT_EXPR = """IF(completed, CASE WHEN home_score > away_score THEN 'home' WHEN home_score < away_score THEN 'away'
    WHEN home_score = away_score THEN 'tie' END, NULL)"""


def versions(responses: DataFrame) -> DataFrame:
    """Parse each response once into game versions. A failed or empty response yields a row with null ``event_no``."""
    events_expr = array_elements("document", "$.events")
    competitors_expr = read_records("event", COMPETITORS_PATH, COMPETITOR_FIELDS)
    events = (
        judged(responses.filter("endpoint = 'scoreboard'"), JSON_PATHS)
        .selectExpr(
            *FAILURE_COLUMNS, f"posexplode_outer({events_expr}) AS (event_no, event)"
        )
        .selectExpr(
            "* EXCEPT (event)",
            *read_fields("event", GAME_FIELDS),
            f"{competitors_expr} AS competitors",
        )
        .selectExpr(
            "*",
            *(
                f"get(filter(competitors, team -> team.side = '{side}'), 0) AS {side}"
                for side in SIDES
            ),
        )
    )
    return events.selectExpr(
        "* EXCEPT (date, competitors, home, away)",
        f"{_GAME_DATE_EXPR} AS game_day",
        *(f"{side}.id AS {side}_team_id" for side in SIDES),
        *(
            rf"try_cast(regexp_extract({side}.score, r'\A([0-9]{{1,9}})\z') AS int) AS {side}_score"
            for side in SIDES
        ),
    )


def failed_responses(game_versions: DataFrame) -> DataFrame:
    """Return the scoreboard responses that failed or were malformed."""
    return game_versions.filter("outcome != 'ok'").select(*FAILURE_COLUMNS)


def find_events_without_id(game_versions: DataFrame) -> DataFrame:
    """Return events with a null ``event_id``, identified by their index in the response."""
    return game_versions.filter("event_no IS NOT NULL AND event_id IS NULL").select(
        "response_id", "league", "event_no"
    )


def season(game_versions: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each game's latest version, with team names and the ``result`` if completed.

    Fields are never merged across versions.
    """
    versions_with_id = game_versions.filter("event_id IS NOT NULL")
    games = first_per_group(
        versions_with_id, ["league", "event_id"], [*newest_first(), desc("event_no")]
    )
    team_names = summarise(teams, TEAM_KEY, {"name": "min(display_name)"})
    for side in SIDES:
        team_lookup = team_names.withColumnsRenamed(
            {"team_id": f"{side}_team_id", "name": f"{side}_team"}
        )
        games = join_summary(games, team_lookup, ["league", f"{side}_team_id"], "left")
    return games.select(
        *("league", "event_id", "response_id", "game_day", "completed", "attendance"),
        *(
            f"{side}_{suffix}"
            for side in SIDES
            for suffix in ("team_id", "team", "score")
        ),
        expr(_RESULT_EXPR).alias("result"),
    )
