"""Entry points for ``api_responses``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.execution import checkpoint, run_concurrently, new_scratch_path
from cohortlens.functions.literals import from_records
from cohortlens.plans.service import (
    box_scores,
    careers,
    documents,
    games,
    ingest,
    reports,
    responses,
)
from cohortlens.sources.release import publish
from cohortlens.sources.service import (
    ReplayService,
    Service,
    as_service,
    fetch_documents,
)
from cohortlens.sources.tables import Source, read_schemaless_table, read_table


def _log(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "api_responses")


def _build_replay_service(
    spark: SparkSession, source: Source, endpoint_filter: Column
) -> Service:
    return ReplayService(_log(spark, source).filter(endpoint_filter))


def _flatten_log(
    log: DataFrame, *flatteners: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Flatten the log into one table per flattener, running their latest-response lookups concurrently."""
    return run_concurrently(log.sparkSession, lambda flatten: flatten(log), flatteners)


def _build_team_standings(log: DataFrame) -> DataFrame:
    return reports.team_standings(
        *_flatten_log(log, documents.teams, documents.standings)
    )


def _build_team_players(log: DataFrame) -> DataFrame:
    return reports.join_rosters_to_teams(
        *_flatten_log(log, documents.rosters, documents.teams)
    )


def api_standings_export_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export current team standings as CSV, along with rankings and group means. Returns the team standings."""
    log = _log(spark, source).filter("endpoint IN ('teams', 'standings')")
    with publish(spark, output) as release:
        release.write(
            "failed_responses", lambda: responses.failures(log, documents.JSON_PATHS)
        )
        team_standings = checkpoint(_build_team_standings(log))
        release.write("team_standings", team_standings, "csv")
        release.write("rankings", lambda: reports.rankings(team_standings))
        release.write("group_means", lambda: reports.group_means(team_standings))
    return team_standings


def api_roster_export_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the listed teams' rosters as CSV and report skipped teams. Returns the players joined to standings."""
    log = _log(spark, source)
    flatteners = [documents.teams, documents.standings, documents.roster_documents]
    teams, standings, rosters = run_concurrently(
        spark, lambda flatten: checkpoint(flatten(log)), flatteners
    )
    with publish(spark, output) as release:
        release.write(
            "skipped_teams", lambda: reports.skipped_teams(teams, rosters, log)
        )
        players = checkpoint(
            reports.join_rosters_to_teams(
                documents.flatten_roster_players(rosters), teams
            )
        )
        players_with_standings = reports.with_standings(players, standings)
        release.write("rosters", players, "csv")
        release.write("roster_summary", lambda: reports.roster_summary(players))
        release.write("position_counts", lambda: reports.position_counts(players))
        release.write(
            "experience_correlations",
            lambda: reports.experience_correlations(players_with_standings),
        )
    return players_with_standings


def roster_fetch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    service: Service | None = None,
    parameters: ingest.Parameters | None = None,
) -> DataFrame:
    """Fetch every listed team's roster and store the raw responses. Returns each request's outcome.

    Failed requests are published with their errors and do not affect other requests. Rerunning with the same
    ``output`` sends only unanswered requests. If ``service`` is omitted, responses are replayed from the log.
    """
    output_path = output or new_scratch_path(spark, "rosters")
    requests = ingest.build_roster_requests(
        documents.teams(_log(spark, source)), parameters
    )
    service = service or _build_replay_service(
        spark, source, col("endpoint").startswith("teams/")
    )
    roster_responses = fetch_documents(requests, service, f"{output_path}/replies")
    with publish(spark, output_path) as release:
        outcomes = release.store(
            "outcomes", reports.get_request_outcomes(roster_responses, reports.TEAM_KEY)
        )
        release.write(
            "failed_requests", outcomes.filter("outcome != 'ok'").drop("body_chars")
        )
    return outcomes.drop("error")


def api_live_ingest_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    service: Service | None = None,
    leagues: Sequence[str] | None = None,
    parameters: ingest.Parameters | None = None,
) -> DataFrame:
    """Fetch, log, flatten and export each league's teams, standings, scoreboard and rosters.

    Returns one row per request. Failed requests are published with their errors and do not fail the job. Rerunning
    with the same ``output`` sends only unanswered requests, so a full refresh requires a new directory. ``source`` is
    read only as a fallback when ``leagues`` or ``service`` is omitted.
    """
    output_path = output or new_scratch_path(spark, "ingest")

    def fetch(requests: DataFrame, endpoint_filter: Column) -> DataFrame:
        return checkpoint(
            fetch_documents(
                requests,
                service or _build_replay_service(spark, source, endpoint_filter),
                f"{output_path}/replies",
            )
        )

    leagues_df = (
        _log(spark, source)
        if leagues is None
        else from_records(spark, zip(leagues), "league string")
    )
    league_responses = fetch(
        ingest.build_league_requests(leagues_df, parameters),
        col("endpoint").isin(*ingest.LEAGUE_ENDPOINTS),
    )
    flatteners = [documents.teams, documents.standings, documents.scoreboard_events]
    teams, standings, events = run_concurrently(
        spark, lambda flatten: checkpoint(flatten(league_responses)), flatteners
    )
    roster_responses = fetch(
        ingest.build_roster_requests(teams, parameters).drop("team_id"),
        col("endpoint").startswith("teams/"),
    )
    players = checkpoint(documents.rosters(roster_responses))

    with publish(spark, output_path, "csv") as release:
        tables = {
            "team_standings": reports.team_standings(teams, standings),
            "events": events,
            "rosters": reports.join_rosters_to_teams(players, teams),
        }
        team_standings, *other_tables = run_concurrently(
            spark, lambda item: release.store(*item), tables.items()
        )
        flat_tables = dict(
            zip(ingest.REQUEST_KINDS, (teams, standings, events, players))
        )
        exported_tables = dict(
            zip(ingest.REQUEST_KINDS, (team_standings, team_standings, *other_tables))
        )
        outcomes = reports.get_request_outcomes(
            league_responses.unionByName(roster_responses), ["league", "endpoint"]
        ).drop("body_chars")
        requests = release.store(
            "requests", ingest.add_row_counts(outcomes, flat_tables, exported_tables)
        )
        release.write(
            "failed_requests",
            requests.filter("outcome != 'ok'").select(*outcomes.columns),
        )
    return requests.drop("error")


def api_box_score_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    service: Service | str | Mapping[str, object] | None = None,
    ids: DataFrame | None = None,
    league: str = "",
) -> DataFrame:
    """Fetch every game's summary and publish player stat lines and team totals. Returns the player stat lines.

    Games come from the ``match_id`` column of ``ids``, which defaults to the ``games`` table. Raw responses are stored
    before parsing. Failed requests are published with their errors and do not fail the job. Rerunning with the same
    ``output`` sends only unanswered requests.
    """
    output_path = output or new_scratch_path(spark, "box-scores")
    requests = box_scores.requests(
        read_schemaless_table(spark, source, "games") if ids is None else ids, league
    )
    parsed_players = checkpoint(
        box_scores.parse_players(
            fetch_documents(requests, as_service(service), f"{output_path}/replies")
        )
    )
    with publish(spark, output_path) as release:
        release.write(
            "failed_requests",
            parsed_players.filter("outcome != 'ok'").select(
                "match_id", *responses.REQUEST_REPORT
            ),
        )
        release.write(
            "players_without_id", box_scores.find_players_without_id(parsed_players)
        )
        player_lines = release.store(
            "player_lines", box_scores.player_lines(parsed_players)
        )
        release.write("team_totals", box_scores.team_totals(player_lines))
    return player_lines


def api_career_stats_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    service: Service | str | Mapping[str, object] | None = None,
    ids: DataFrame | None = None,
    league: str = "",
) -> DataFrame:
    """Fetch every athlete's record and publish season entries and career statistics. Returns the career statistics.

    Athletes come from the ``athlete_id`` column of ``ids``, which defaults to the ``athletes`` table. Responses,
    failures and reruns are handled as in :func:`api_box_score_job`.
    """
    output_path = output or new_scratch_path(spark, "careers")
    requests = careers.requests(
        read_schemaless_table(spark, source, "athletes") if ids is None else ids, league
    )
    parsed_seasons = checkpoint(
        careers.parse_seasons(
            fetch_documents(requests, as_service(service), f"{output_path}/replies")
        )
    )
    with publish(spark, output_path) as release:
        failed_requests = parsed_seasons.filter("outcome != 'ok'")
        release.write(
            "failed_requests",
            failed_requests.select("athlete_id", *responses.REQUEST_REPORT),
        )
        release.write("season_entries", careers.season_entries(parsed_seasons))
        return release.store("careers", careers.aggregate_careers(parsed_seasons))


def scoreboard_season_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge all scoreboards into one typed table of games with teams, scores and results. Returns that table."""
    log = _log(spark, source)
    game_versions, teams = run_concurrently(
        spark,
        lambda flatten: checkpoint(flatten(log)),
        [games.versions, documents.teams],
    )
    with publish(spark, output) as release:
        release.write("failed_responses", games.failed_responses(game_versions))
        release.write("events_without_id", games.find_events_without_id(game_versions))
        release.write("games", games.season(game_versions, teams))
    return release.read("games")


def scoreboard_events_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the games from all scoreboard responses as CSV. Returns the rows read back from the exported files."""
    with publish(spark, output, "csv") as release:
        release.write("events", documents.scoreboard_events(_log(spark, source)))
    return release.read("events")


def response_shape_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the top-level JSON structure of each endpoint without a predefined schema."""
    return responses.profile_shapes(_log(spark, source))


def api_failed_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Every response that timed out, was refused, is not a JSON object or is too large to be read."""
    return responses.failures(_log(spark, source), documents.JSON_PATHS)


def api_teams_flat(spark: SparkSession, source: Source) -> DataFrame:
    """Return each league's current teams, one per row."""
    return documents.teams(_log(spark, source))


def api_standings_flat(spark: SparkSession, source: Source) -> DataFrame:
    """Return each league's current standings, with arrays of named statistics pivoted into columns."""
    return documents.standings(_log(spark, source))


def api_rosters_flat(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's current players, dropping the entire roster if any player is missing an id."""
    return documents.rosters(_log(spark, source))


def squad_players_flat(spark: SparkSession, source: Source) -> DataFrame:
    """Return the players in every squad response, with nested statistics flattened into columns."""
    return documents.flatten_squad_players(_log(spark, source))


def squad_player_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return the high scorers, guards and most efficient player for each squad response."""
    return documents.build_squad_lists(_log(spark, source))


def standings_rankings(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each league's teams by win rate and by point difference, flagging the top ten by win rate."""
    return reports.rankings(_build_team_standings(_log(spark, source)))


def conference_division_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average team results per conference and per division."""
    return reports.group_means(_build_team_standings(_log(spark, source)))


def roster_team_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's roster size, average age and average experience."""
    return reports.roster_summary(_build_team_players(_log(spark, source)))


def roster_position_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count players by league and position."""
    return reports.position_counts(_build_team_players(_log(spark, source)))


def roster_skipped_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listed teams that have no valid roster, with the reason for each."""
    log = _log(spark, source)
    return reports.skipped_teams(
        *_flatten_log(log, documents.teams, documents.roster_documents), log
    )


def experience_win_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute correlations between team win rate, mean age and mean experience per league."""
    players, standings = _flatten_log(
        _log(spark, source), _build_team_players, documents.standings
    )
    return reports.experience_correlations(reports.with_standings(players, standings))
