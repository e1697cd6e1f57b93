"""Box scores: request one summary per game and flatten it to one row per player, with team and game totals.

The summary schema is ``{teams: [{name, players: [{id, name, statistics: [{name, value}]}]}]}``. All windows and
aggregations are keyed by game, so group size is bounded by what already fits in a single response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lead,
    lit,
    map_filter,
    rint,
    try_element_at,
    try_sum,
    when,
)

from cohortlens.functions.aggregates import stable_total
from cohortlens.functions.nested import entries_to_map
from cohortlens.functions.variant import array_elements, long, number
from cohortlens.operators.documents import (
    JsonField,
    get_schema_paths,
    read_fields,
    read_records,
)
from cohortlens.operators.reshape import nullify_non_finite
from cohortlens.operators.rollup import summarise
from cohortlens.plans.service.responses import REPLY_ERROR, REQUEST_REPORT, judged

TEAM_FIELDS = {"team": JsonField("$.name")}
PLAYER_FIELDS = {"player_id": JsonField("$.id"), "player_name": JsonField("$.name")}
# Also parse goals as longs, since a double cannot represent every integer exactly.
STAT_FIELDS = {
    "name": JsonField("$.name"),
    "value": JsonField("$.value", number),
    "whole": JsonField("$.value", long),
}
JSON_PATHS = (
    *get_schema_paths(TEAM_FIELDS, "$.teams"),
    *get_schema_paths(PLAYER_FIELDS, "$.teams", "$.players"),
    *get_schema_paths(STAT_FIELDS, "$.teams", "$.players", "$.statistics"),
)


def requests(games: DataFrame, league: str = "") -> DataFrame:
    """Build one summary request per distinct, non-null ``match_id``."""
    match_ids = games.selectExpr("string(match_id) AS match_id").dropna().distinct()
    endpoint_columns = {"league": lit(league), "endpoint": lit("summary")}
    return match_ids.withColumns(
        {**endpoint_columns, "parameters": expr("'event=' || url_encode(match_id)")}
    )


def parse_players(responses: DataFrame) -> DataFrame:
    """Parse each response once into player rows. A failed or empty response yields a row with null ``player_no``.

    For duplicate statistic names, the last value is used. Statistics without a name or a finite value are dropped.
    """
    request_columns = ["match_id", *REQUEST_REPORT]
    players = (
        judged(responses, JSON_PATHS)
        .withColumn("error", expr(REPLY_ERROR))
        .selectExpr(
            *request_columns,
            f"posexplode_outer({array_elements('document', '$.teams')}) AS (team_no, side)",
        )
        .selectExpr("*", *read_fields("side", TEAM_FIELDS))
        .selectExpr(
            "* EXCEPT (side)",
            f"posexplode_outer({array_elements('side', '$.players')}) AS (player_no, player)",
        )
        .selectExpr("*", *read_fields("player", PLAYER_FIELDS))
        .selectExpr(
            "*", f"{read_records('player', '$.statistics', STAT_FIELDS)} AS given"
        )
    )
    finite_stats = map_filter(
        entries_to_map("given"), lambda _, value: F.abs(value) < float("inf")
    )
    goals = try_element_at(
        F.filter("given", lambda entry: entry["name"] == "goals"), lit(-1)
    )
    goals_from_double = when(
        goals["value"] == rint(goals["value"]), goals["value"].try_cast("bigint")
    )
    stat_columns = {
        "stats": finite_stats,
        "goals": coalesce(goals["whole"], goals_from_double),
    }
    return players.withColumns(stat_columns).drop("player", "given")


def find_players_without_id(players: DataFrame) -> DataFrame:
    """Return players with a null ``player_id``, identified by their team and player indexes in the summary."""
    players_without_id = players.filter("player_no IS NOT NULL AND player_id IS NULL")
    return players_without_id.select(
        "match_id", "team_no", "player_no", "team", "player_name"
    )


def player_lines(players: DataFrame) -> DataFrame:
    """Return one row per game and player, with team and game goal totals.

    Players are deduplicated by keeping the last entry. Teams are grouped by name, so null names form one group.
    """
    game_window = Window.partitionBy("match_id")
    next_player_id = lead("player_id").over(
        game_window.orderBy("player_id", "team_no", "player_no")
    )
    players_with_id = players.filter("player_id IS NOT NULL").withColumn(
        "later", next_player_id
    )
    return players_with_id.filter("NOT later <=> player_id").select(
        *("match_id", "player_id", "team", "player_name", "stats"),
        try_sum(expr("nvl(goals, 0)"))
        .over(Window.partitionBy("match_id", "team"))
        .alias("team_goals"),
        try_sum(expr("nvl(goals, 0)")).over(game_window).alias("match_goals"),
    )


def team_totals(player_stats: DataFrame) -> DataFrame:
    """Return the ``total`` and the number of ``players`` with a value, per game, team and ``statistic``."""
    values = player_stats.selectExpr(
        "match_id", "team", "explode(stats) AS (statistic, value)"
    )
    aggregates = {"total": stable_total("value"), "players": "count(*)"}
    return nullify_non_finite(
        summarise(values, ["match_id", "team", "statistic"], aggregates)
    )
