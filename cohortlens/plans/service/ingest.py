"""Build the requests for a live ingest and count the rows each one produced."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from cohortlens.functions.literals import nested_literal
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import summarise
from cohortlens.plans.service.reports import TEAM_KEY

# Query parameters by request kind, such as {"scoreboard": {"dates": "20260901-20260930"}}.
Parameters = Mapping[str, Mapping[str, object]]

LEAGUE_ENDPOINTS = ("teams", "standings", "scoreboard")
REQUEST_KINDS = (*LEAGUE_ENDPOINTS, "roster")

# SQL expression for a flattened row's source endpoint, by request kind.
_ENDPOINT_EXPRS = {
    **{name: f"'{name}'" for name in LEAGUE_ENDPOINTS},
    "roster": "concat('teams/', team_id, '/roster')",
}


def _build_query_string(parameters: Parameters | None, kind: str) -> str:
    if unknown_kinds := set(parameters or ()) - set(REQUEST_KINDS):
        raise ValueError(
            f"Parameters are for {', '.join(REQUEST_KINDS)}, not for {', '.join(sorted(unknown_kinds))}."
        )
    return urlencode(sorted((parameters or {}).get(kind, {}).items()), doseq=True)


def build_league_requests(
    leagues: DataFrame, parameters: Parameters | None = None
) -> DataFrame:
    """Build the teams, standings and scoreboard requests for each distinct ``league``."""
    query_strings = nested_literal(
        {name: _build_query_string(parameters, name) for name in LEAGUE_ENDPOINTS},
        "map<string,string>",
    )
    return (
        leagues.select("league")
        .distinct()
        .select("league", explode(query_strings).alias("endpoint", "parameters"))
    )


def build_roster_requests(
    teams: DataFrame, parameters: Parameters | None = None
) -> DataFrame:
    """Build one roster request for each distinct team with a non-null key."""
    team_endpoints = (
        teams.select(*TEAM_KEY)
        .dropna()
        .distinct()
        .selectExpr("*", f"{_ENDPOINT_EXPRS['roster']} AS endpoint")
    )
    return team_endpoints.withColumn(
        "parameters", lit(_build_query_string(parameters, "roster"))
    )


def add_row_counts(
    outcomes: DataFrame,
    flat_tables: Mapping[str, DataFrame],
    exported_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Add ``flat_rows`` and ``exported_rows`` counts to each request. Both mappings are keyed by request kind."""
    row_sources = union_all(
        df.selectExpr(
            "league",
            f"{_ENDPOINT_EXPRS[kind]} AS endpoint",
            f"{tables is flat_tables} AS is_flat",
        )
        for tables in (flat_tables, exported_tables)
        for kind, df in tables.items()
    )
    count_exprs = {
        "flat_rows": "count_if(is_flat)",
        "exported_rows": "count_if(NOT is_flat)",
    }
    join_keys = ["league", "endpoint"]
    return outcomes.join(
        summarise(row_sources, join_keys, count_exprs), join_keys, "left"
    ).fillna(0, list(count_exprs))
