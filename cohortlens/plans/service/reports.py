"""Join and aggregate teams, standings and rosters. Team ids are scoped to a league."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, rank

from cohortlens.functions.aggregates import rounded_mean
from cohortlens.operators.correlation import compute_pair_statistics
from cohortlens.operators.ranking import first_per_group, number_rows
from cohortlens.operators.rollup import summarise
from cohortlens.plans.service.documents import JSON_PATHS, filter_roster_responses
from cohortlens.plans.service.responses import (
    FAILURE_KIND,
    REPLY_ERROR,
    newest_first,
    outcomes,
)

TEAM_KEY = ["league", "team_id"]
TOP_TEAMS = 10

_GROUP_MEANS = {
    "avg_wins": "wins",
    "avg_losses": "losses",
    "avg_win_pct": "win_pct",
    "avg_pts_for": "points_for",
    "avg_pts_against": "points_against",
}


def team_standings(teams: DataFrame, standings: DataFrame) -> DataFrame:
    """Inner join teams to their standings and add the point difference."""
    joined_df = teams.join(standings.drop("team_abbr"), TEAM_KEY)
    return joined_df.selectExpr("*", "points_for - points_against AS point_diff")


def rankings(standings: DataFrame) -> DataFrame:
    """Rank teams within each league by win rate and by point difference. Ties share a rank.

    Each window partition is bounded by a single standings document, regardless of the size of the log.
    """
    league_window = Window.partitionBy("league")
    return standings.select(
        *TEAM_KEY,
        "display_name",
        "conference",
        "division",
        *_GROUP_MEANS.values(),
        "point_diff",
        rank().over(league_window.orderBy(desc("win_pct"))).alias("win_pct_rank"),
        rank().over(league_window.orderBy(desc("point_diff"))).alias("point_diff_rank"),
    ).selectExpr("*", f"win_pct_rank <= {TOP_TEAMS} AS top_ten")


def group_means(standings: DataFrame) -> DataFrame:
    """Compute average results per conference and per division in a single aggregation."""
    levels_expr = (
        "stack(2, 'conference', '', 'division', division) AS (level, division)"
    )
    group_keys = ["league", "level", "conference", "division"]
    stacked_df = standings.selectExpr("* EXCEPT (division)", levels_expr).dropna(
        subset=group_keys
    )
    mean_exprs = {
        name: rounded_mean(column, digits=2, decimals=17)
        for name, column in _GROUP_MEANS.items()
    }
    return summarise(
        stacked_df, group_keys, {"teams": "count(display_name)", **mean_exprs}
    )


def join_rosters_to_teams(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Inner join roster players to their team's details."""
    team_details = teams.selectExpr(
        *TEAM_KEY, "abbreviation AS team_abbr", "display_name", "location", "nickname"
    )
    return rosters.join(team_details, TEAM_KEY)


def with_standings(players: DataFrame, standings: DataFrame) -> DataFrame:
    """Add the team's conference, division and win-loss record to each player, or nulls if it has no standings."""
    team_records = standings.select(
        *TEAM_KEY, "conference", "division", "wins", "losses", "win_pct"
    )
    return players.join(team_records, TEAM_KEY, "left")


def get_request_outcomes(responses: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each request's outcome, with the body length on success or the error on failure."""
    return outcomes(responses, JSON_PATHS).selectExpr(
        *key_columns,
        "status",
        "outcome",
        "IF(outcome = 'ok', bigint(length(body)), NULL) AS body_chars",
        f"{REPLY_ERROR} AS error",
    )


def skipped_teams(
    teams: DataFrame, roster_documents: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the listed teams that have no valid roster.

    ``reason`` is the current roster's validation error (``flaw``), the latest request's outcome, or 'never_requested'.
    """
    rosters = roster_documents.select(
        *TEAM_KEY, "flaw", expr("flaw IS NULL AS is_complete")
    )
    skipped_df = (
        teams.select(*TEAM_KEY, "display_name")
        .dropna(subset=TEAM_KEY)
        .distinct()
        .join(rosters, TEAM_KEY, "left")
        .filter("is_complete IS NOT TRUE")
    )
    # If a team has no roster document, all of its responses failed, so there is no need to parse the bodies again.
    attempts = filter_roster_responses(responses).selectExpr(
        "*", f"{FAILURE_KIND} AS outcome"
    )
    latest_attempts = first_per_group(attempts, TEAM_KEY, newest_first())
    return skipped_df.join(latest_attempts, TEAM_KEY, "left").selectExpr(
        *TEAM_KEY,
        "display_name",
        "coalesce(flaw, outcome, 'never_requested') AS reason",
    )


def roster_summary(players: DataFrame) -> DataFrame:
    """Compute roster size, mean age and mean experience for each team with a non-null display name."""
    return summarise(
        players.filter("display_name IS NOT NULL"),
        ["league", "display_name"],
        {
            "roster_size": "count(*)",
            "avg_age": rounded_mean("age", 1),
            "avg_experience": rounded_mean("experience", 1),
        },
    )


def position_counts(players: DataFrame) -> DataFrame:
    """Count players per position in each league and rank the positions by descending count."""
    counts = summarise(players, ["league", "position"], {"players": "count(*)"})
    ranked_df = number_rows(counts, [desc("players"), "position"], by=["league"])
    return ranked_df.withColumn("place", expr("int(place)"))


def experience_correlations(players_with_standings: DataFrame) -> DataFrame:
    """Compute pairwise correlations of win rate, mean age and mean experience per league, weighting teams equally."""
    group_keys = ["league", "display_name", "wins", "win_pct"]
    team_means = summarise(
        players_with_standings.dropna(subset=group_keys),
        group_keys,
        {"avg_age": rounded_mean("age", 2), "avg_exp": rounded_mean("experience", 2)},
    )
    return compute_pair_statistics(
        team_means, list(combinations(["win_pct", "avg_age", "avg_exp"], 2)), ["league"]
    ).selectExpr(
        "league",
        "x_name AS measure_a",
        "y_name AS measure_b",
        "n AS teams",
        "round(correlation, 3) AS correlation",
    )
