"""Careers: request one record per athlete and aggregate its season entries.

The record schema is ``{league, name, seasons: [{id, season, team, salary_m, statistics: {ppg, rpg, apg, per}}]}``,
where ``id`` reflects insertion order. All windows and aggregations are keyed by athlete, so group size is bounded
by what already fits in a single response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, expr, lag, lit

from cohortlens.functions.aggregates import stable_mean, stable_total
from cohortlens.functions.variant import array_elements, integer, long, number
from cohortlens.operators.documents import JsonField, get_schema_paths, read_fields
from cohortlens.operators.reshape import nullify_non_finite
from cohortlens.operators.rollup import summarise
from cohortlens.plans.service.responses import REPLY_ERROR, REQUEST_REPORT, judged

AVERAGED_STATS = ("ppg", "rpg", "apg", "per")

ATHLETE_FIELDS = {"league": JsonField("$.league"), "player_name": JsonField("$.name")}
SEASON_FIELDS = {
    "entry_id": JsonField("$.id", long),
    "season": JsonField("$.season", integer),
    "team_name": JsonField("$.team"),
    **{name: JsonField(f"$.statistics.{name}", number) for name in AVERAGED_STATS},
    "salary_m": JsonField("$.salary_m", number),
}
JSON_PATHS = (
    *get_schema_paths(ATHLETE_FIELDS),
    *get_schema_paths(SEASON_FIELDS, "$.seasons"),
)

CAREER_AGGREGATES = {
    "seasons": "count(season)",
    "first_season": "min(season)",
    "last_season": "max(season)",
    "teams": "count(DISTINCT team_name)",
    "last_team": "max_by(team_name, season)",
    **{f"career_{name}": stable_mean(name) for name in AVERAGED_STATS},
    "career_salary_m": f"IF(count(salary_m) > 0, {stable_total('salary_m')}, NULL)",
    "best_season": "min_by(season, nvl2(per, struct(-per, season), NULL))",
}


def requests(athletes: DataFrame, league: str = "") -> DataFrame:
    """Build one career record request per distinct, non-null ``athlete_id``."""
    athlete_ids = athletes.select("athlete_id").dropna().distinct()
    endpoint = expr("'athletes/' || string(athlete_id)")
    return athlete_ids.withColumns(
        {"league": lit(league), "endpoint": endpoint, "parameters": lit("")}
    )


def parse_seasons(responses: DataFrame) -> DataFrame:
    """Parse each response once into season entries. A failed or empty response yields a row with null ``entry_no``.

    ``is_counted`` flags the earliest inserted entry for each athlete and non-null season.
    """
    request_columns = ["athlete_id", *REQUEST_REPORT]
    entries = (
        judged(responses, JSON_PATHS)
        .withColumn("error", expr(REPLY_ERROR))
        .selectExpr(
            *request_columns, *read_fields("document", ATHLETE_FIELDS), "document"
        )
        .selectExpr(
            *request_columns,
            *ATHLETE_FIELDS,
            f"posexplode_outer({array_elements('document', '$.seasons')}) AS (entry_no, entry)",
        )
        .selectExpr("* EXCEPT (entry)", *read_fields("entry", SEASON_FIELDS))
    )
    athlete_window = Window.partitionBy("athlete_id").orderBy(
        "season", asc_nulls_last("entry_id"), "entry_no"
    )
    # Null seasons sort first, so their lag is also null and they are never flagged.
    is_first = ~col("season").eqNullSafe(lag("season").over(athlete_window))
    return nullify_non_finite(entries).withColumn("is_counted", is_first)


def season_entries(entries: DataFrame) -> DataFrame:
    """Return all season entries as typed rows, including those where ``is_counted`` is false."""
    return entries.filter("entry_no IS NOT NULL").select(
        "athlete_id", *ATHLETE_FIELDS, "entry_no", *SEASON_FIELDS, "is_counted"
    )


def aggregate_careers(entries: DataFrame) -> DataFrame:
    """Return one career row per successfully fetched athlete, including athletes with no seasons.

    Seasons are weighted equally. The best season has the highest efficiency rating, with ties going to the earliest.
    """
    masked_fields = (
        f"IF(is_counted, {name}, NULL) AS {name}" for name in SEASON_FIELDS
    )
    masked_entries = entries.filter("outcome = 'ok'").selectExpr(
        "athlete_id", *ATHLETE_FIELDS, *masked_fields
    )
    return nullify_non_finite(
        summarise(
            masked_entries.repartition("athlete_id"),
            ["athlete_id", *ATHLETE_FIELDS],
            CAREER_AGGREGATES,
        )
    )
