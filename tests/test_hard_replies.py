"""Test API responses that exceed the JSON parser's depth or size limits. All responses are synthetic."""

import json
from datetime import datetime

import pytest

from cohortlens.functions.json_parsing import (
    MAX_DEPTH,
    folded,
    parsed_object,
    unfold_json,
)
from cohortlens.functions.literals import from_records, text_literal
from cohortlens.operators.documents import DUPLICATE_KEYS_SETTING
from cohortlens.plans.seasons.queries import season_capacity_trend
from cohortlens.plans.service import documents, queries, reports, responses
from cohortlens.sources.release import get_latest_release
from cohortlens.sources.service import HttpService, fetch_documents, read_response_log
from cohortlens.streaming.queries import stream_standings_upsert
from tests.support import (
    assert_same_rows,
    collect_as_map,
    add_row_ids,
    to_records,
    run_sql,
    get_reference_sql,
    write_tables,
)

DEEPLY_NESTED_ARRAY = "[" * 1100 + '"]\\"é"' + "]" * 1100
DEEPLY_NESTED_BODY = f'{{"trace": {DEEPLY_NESTED_ARRAY}}}'

TEAMS_BODY = json.dumps(
    {"sports": [{"leagues": [{"teams": [{"team": {"id": key}} for key in "123"]}]}]}
)
STANDINGS_BODY = json.dumps(
    {"children": [{"children": [{"standings": {"entries": [{"team": {"id": "1"}}]}}]}]}
)
ROSTER_BODY = json.dumps({"athletes": [{"items": [{"id": "x"}]}]})


def write_response_log(data_dir, *entries):
    """Write (endpoint, status, body) entries as one league's response log. Later entries supersede earlier ones."""
    common_fields = {"league": "a", "fetched_at": datetime(2026, 1, 1)}
    rows = [
        common_fields | dict(zip(("endpoint", "status", "body"), entry))
        for entry in entries
    ]
    return write_tables(data_dir, api_responses=add_row_ids(rows, "response_id"))


def add_deeply_nested_fields(body):
    """Prepend an unused, deeply nested field to every non-empty JSON object in ``body``."""
    return body and body.replace('{"', f'{{"trace": {DEEPLY_NESTED_ARRAY}, "')


@pytest.fixture
def failing_deeply(tmp_path):
    roster_responses = [
        (500, DEEPLY_NESTED_BODY),
        (200, add_deeply_nested_fields(ROSTER_BODY)),
        (None, DEEPLY_NESTED_BODY),
    ]
    return write_response_log(
        tmp_path,
        *[
            ("teams", 200, DEEPLY_NESTED_BODY),
            ("teams", 200, TEAMS_BODY),
            ("standings", 500, DEEPLY_NESTED_BODY),
        ],
        *[
            ("scoreboard", 200, '{"events": [{"id": "g"}]}'),
            ("scoreboard", 500, DEEPLY_NESTED_BODY),
        ],
        *[
            (f"teams/{team_id}/roster", *response)
            for team_id, response in enumerate(roster_responses, start=1)
        ],
    )


def test_roster_fetch_preserves_per_request_outcomes_across_restart(
    spark, failing_deeply, tmp_path
):
    for _ in range(2):
        fetched_df = queries.roster_fetch(spark, failing_deeply, f"{tmp_path}/out")
        assert sorted(fetched_df.select("team_id", "outcome").collect()) == [
            ("1", "http_error"),
            ("2", "ok"),
            ("3", "timeout"),
        ]
    assert read_response_log(spark, f"{tmp_path}/out/replies").count() == 4


def test_live_ingest_tolerates_deeply_nested_error_responses_across_restart(
    spark, failing_deeply, tmp_path
):
    for _ in range(2):
        requests_df = queries.api_live_ingest_job(
            spark, failing_deeply, f"{tmp_path}/out"
        )
        assert sorted(
            requests_df.select("endpoint", "outcome", "flat_rows").collect()
        ) == [
            ("scoreboard", "http_error", 0),
            ("standings", "http_error", 0),
            ("teams", "ok", 3),
            ("teams/1/roster", "http_error", 0),
            ("teams/2/roster", "ok", 1),
            ("teams/3/roster", "timeout", 0),
        ]


def test_scoreboard_job_reports_deeply_nested_error_response(
    spark, failing_deeply, tmp_path
):
    games_df = queries.scoreboard_season_job(spark, failing_deeply, f"{tmp_path}/out")
    assert [row.event_id for row in games_df.collect()] == ["g"]
    failed_df = get_latest_release(spark, f"{tmp_path}/out").read("failed_responses")
    assert collect_as_map(failed_df, "response_id", "outcome") == {5: "http_error"}


@pytest.mark.parametrize(
    ("query", "endpoint", "body", "rows"),
    [
        (queries.api_teams_flat, "teams", TEAMS_BODY, 3),
        (queries.api_standings_flat, "standings", STANDINGS_BODY, 1),
        (stream_standings_upsert, "standings", STANDINGS_BODY, 1),
        (queries.api_rosters_flat, "teams/1/roster", ROSTER_BODY, 1),
    ],
)
def test_superseded_body_is_not_validated_or_parsed(
    spark, tmp_path, monkeypatch, query, endpoint, body, rows
):
    def fail_on_superseded(func):
        guard_template = "IF(contains({0}, 'superseded'), raise_error('A superseded body was read.'), {0})"
        return lambda body_expr, *args: func(guard_template.format(body_expr), *args)

    superseded_responses = [
        (endpoint, 200, f'{{"superseded": {DEEPLY_NESTED_ARRAY}}}')
    ] * 2
    newer_responses = [
        (endpoint, 200, body),
        (endpoint, 200, body[:-1]),
        (endpoint, 200, None),
        (endpoint, 503, body),
    ]
    tables = write_response_log(
        tmp_path, *superseded_responses, *newer_responses, *[("other", 200, None)] * 12
    )
    monkeypatch.setattr(
        "cohortlens.operators.documents.parsed_object",
        fail_on_superseded(parsed_object),
    )
    if query is not stream_standings_upsert:
        # The streaming query is exempt: it must validate every body in order to report malformed ones.
        monkeypatch.setattr(
            responses, "is_object", fail_on_superseded(responses.is_object)
        )
    assert query(spark, tables).count() == rows
    with pytest.raises(Exception, match="A superseded body was read"):
        queries.response_shape_profile(spark, tables).collect()


@pytest.mark.parametrize("repeated_keys", ["true", "false"])
@pytest.mark.parametrize(
    "query",
    [queries.api_teams_flat, queries.api_standings_flat, queries.api_rosters_flat],
)
def test_unused_deeply_nested_fields_do_not_affect_results(
    spark, awkward_tables, tmp_path, configure, query, repeated_keys
):
    configure({DUPLICATE_KEYS_SETTING: repeated_keys})
    log_rows = to_records(run_sql(awkward_tables, "FROM api_responses"))
    tables = write_tables(
        tmp_path,
        api_responses=[
            row | {"body": add_deeply_nested_fields(row["body"])} for row in log_rows
        ],
    )
    assert_same_rows(
        query(spark, tables), run_sql(awkward_tables, get_reference_sql(query))
    )


def test_deeply_nested_values_in_schema_fields_parse_like_shallow_values(
    spark, tmp_path
):
    very_deep_array = "[" * 100_000 + "]" * 100_000
    squad_body = f'{{"team": {very_deep_array}, "players": [{DEEPLY_NESTED_ARRAY}, {{"name": "n", "stats": {{"ppg": 9, "log": {DEEPLY_NESTED_ARRAY}}}}}]}}'
    scoreboard_body = (
        f'{{"events": [{{"id": 7, "status": {{"log":{DEEPLY_NESTED_ARRAY}}}}}]}}'
    )
    tables = write_response_log(
        tmp_path, ("squads/1", 200, squad_body), ("scoreboard", 200, scoreboard_body)
    )

    players_df = queries.squad_players_flat(spark, tables).select(
        "player_no", "team", "name", "ppg", "other_stats"
    )
    assert sorted(players_df.collect()) == [
        (0, None, None, None, {}),
        (1, None, "n", 9, {"log": None}),
    ]
    events_df = queries.scoreboard_events_export(spark, tables)
    assert collect_as_map(events_df, "event_id", "status_json") == {
        "7": f'{{"log":{DEEPLY_NESTED_ARRAY}}}'
    }
    profile_df = queries.response_shape_profile(spark, tables)
    assert collect_as_map(profile_df, "top_key", "max_length") == {
        "team": 1,
        "players": 2,
        "events": 1,
    }


def test_season_capacity_trend_handles_deeply_nested_document(spark, tmp_path):
    body = add_deeply_nested_fields(
        '{"raw": {"games": [{"season": 2024, "capacity_pct": 0.5}]}}'
    )
    tables = write_tables(
        tmp_path, season_documents=[{"document_id": 1, "school": "Alda", "body": body}]
    )
    assert season_capacity_trend(spark, tables).collect() == [(1, "Alda", 2024, 1, 0.5)]


def test_json_folding_round_trips_around_depth_limit(spark):
    def get_depth(value):
        children = value.values() if isinstance(value, dict) else value
        return (
            1 + max(map(get_depth, children), default=0)
            if isinstance(value, (dict, list))
            else 0
        )

    json_strings = [
        '{"é]": [' * 10
        + "[" * extra_depth
        + '{}, "\\\\", [1e3]'
        + "]" * extra_depth
        + "]}" * 10
        for extra_depth in range(77, 83)
    ]
    df = from_records(spark, zip(json_strings), "text string").selectExpr(
        "text", f"{folded('text')} AS shallow"
    )
    for original, depth_limited, restored in df.selectExpr(
        "*", unfold_json("shallow")
    ).collect():
        assert restored == original
        assert get_depth(json.loads(depth_limited)) == min(
            get_depth(json.loads(original)), MAX_DEPTH
        )


def test_oversized_body_is_parsed_unless_schema_fields_are_oversized(spark):
    def make_oversized_response(team_id, field):
        prefix, suffix = map(
            text_literal, ROSTER_BODY.replace('"x"', f'"x", "{field}": "@"').split("@")
        )
        return spark.range(team_id, team_id + 1, numPartitions=1).selectExpr(
            *(
                "id AS response_id",
                "'a' AS league",
                "'teams/' || id || '/roster' AS endpoint",
                "200 AS status",
            ),
            *(
                "timestamp_seconds(id) AS fetched_at",
                f"{prefix} || repeat('x', {2**27} + int(id)) || {suffix} AS body",
            ),
        )

    log_df = (
        make_oversized_response(1, "photo")
        .union(make_oversized_response(2, "fullName"))
        .coalesce(1)
    )
    rosters_df = documents.roster_documents(log_df).checkpoint()
    assert collect_as_map(
        documents.flatten_roster_players(rosters_df), "team_id", "player_id"
    ) == {"1": "x"}
    teams_df = rosters_df.selectExpr("league", "team_id", "'' AS display_name")
    assert collect_as_map(
        reports.skipped_teams(teams_df, rosters_df, log_df), "team_id", "reason"
    ) == {"2": "too_large"}
    assert collect_as_map(
        responses.failures(log_df, documents.JSON_PATHS), "response_id", "outcome"
    ) == {2: "too_large"}


def test_unserializable_response_does_not_fail_other_requests(spark, tmp_path):
    stub_responses = {
        "fine": (200, "{}"),
        "bytes": (200, b"\xff{}"),
        "half": (200, "\ud83d"),
    }
    stub_responses |= {"odd": ("OK", ""), "no": (200, 5)}
    service = HttpService(
        "{endpoint}",
        pause_seconds=0,
        connections=1,
        get=lambda url, timeout: stub_responses[url],
    )
    requests_df = from_records(
        spark, zip(stub_responses), "endpoint string"
    ).selectExpr("*", "'' AS league", "'' AS parameters")
    fetched_rows = fetch_documents(requests_df, service, str(tmp_path)).collect()
    assert {
        row.endpoint: (row.status, row.body, bool(row.error)) for row in fetched_rows
    } == {
        "fine": (200, "{}", False),
        "bytes": (200, "�{}", False),
        "half": (200, "�" * 3, False),
        "odd": (None, None, True),
        "no": (None, None, True),
    }
