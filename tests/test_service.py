"""Tests for fetching, profiling and exporting API responses, using Python's JSON parser as the reference."""

import csv
import json
import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from cohortlens.functions.literals import from_records
from cohortlens.operators.documents import DUPLICATE_KEYS_SETTING, parse_objects
from cohortlens.plans.service import queries
from cohortlens.sources.release import get_latest_release
from cohortlens.sources.service import (
    HttpService,
    ReplayService,
    fetch_documents,
    read_response_log,
)
from tests.support import (
    assert_same_rows,
    get_broadcast_columns,
    collect_as_map,
    add_row_ids,
    to_records,
    run_sql,
    write_tables,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
NESTED_FIELDS = ("status", "competitions")


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def parse_valid_responses(tables):
    for response in to_records(
        run_sql(tables, "FROM api_responses WHERE status < 400 AND body IS NOT NULL")
    ):
        try:
            document = json.loads(response["body"])
        except ValueError:
            continue
        if isinstance(document, dict):
            yield response, document


def requests(spark, *endpoints):
    rows = [("a b", endpoint, "") for endpoint in endpoints]
    return from_records(
        spark, rows, "league string, endpoint string, parameters string"
    )


def make_teams_body(*teams):
    return json.dumps(
        {"sports": [{"leagues": [{"teams": [{"team": team} for team in teams]}]}]}
    )


def write_response_log(directory, *responses):
    """Write a single-league response log from (endpoint, body) pairs. Later responses supersede earlier ones."""
    rows = [
        {"league": "a", "endpoint": path, "status": 200, "body": body}
        for path, body in responses
    ]
    return write_tables(directory, api_responses=add_row_ids(rows, "response_id"))


@pytest.mark.parametrize("repeated_keys", ["true", "false"])
def test_parse_objects_accepts_only_a_single_valid_json_object(
    spark, configure, repeated_keys
):
    configure({DUPLICATE_KEYS_SETTING: repeated_keys})
    original_conf = spark.conf.getAll
    nested = '{"b": [{"a": 1, "a": 0.123456789012345678901}, "é\\n", null, true]}'
    expected = {' {"a": 1, "a": 2}\n': '{"a":2}', "{}": "{}"}
    expected[nested] = '{"b":[{"a":0.123456789012345678901},"é\\n",null,true]}'
    invalid = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": NaN}',
        '{"a": 1,}',
        "[{}]",
        '"{}"',
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [*invalid, '{},"end of document"', '{},{"end": true}]', "{'a': 1}", '{"a": 01}']
    )
    parsed_df = parse_objects(
        from_records(spark, [[body] for body in expected], "body string"), "body"
    )
    assert (
        collect_as_map(
            parsed_df.selectExpr("body", "to_json(document) AS text"), "body", "text"
        )
        == expected
    )
    assert spark.conf.getAll == original_conf


def test_very_long_string_does_not_cause_fallback_to_older_snapshot(spark, tmp_path):
    latest_body = make_teams_body({"id": "new", "about": "x" * 21_000_000})
    tables = write_response_log(
        tmp_path, ("teams", make_teams_body({"id": "old"})), ("teams", latest_body)
    )
    assert [row.team_id for row in queries.api_teams_flat(spark, tables).collect()] == [
        "new"
    ]


def test_deeply_nested_document_does_not_cause_fallback_to_older_snapshot(
    spark, tmp_path
):
    tables = write_response_log(
        tmp_path,
        ("teams", make_teams_body({"id": "old"})),
        ("teams", '{"a":' * 1500 + "1" + "}" * 1500),
    )
    assert queries.api_teams_flat(spark, tables).collect() == []


def test_response_shape_profile_matches_python_parser(spark, tables):
    groups = defaultdict(list)
    for response, document in parse_valid_responses(tables):
        for key, value in document.items():
            groups[
                re.sub("[0-9]+", "{id}", response["endpoint"]),
                key,
                JSON_TYPE_NAMES[type(value)],
            ].append(value)

    profile = {
        tuple(row[:3]): row
        for row in queries.response_shape_profile(spark, tables).collect()
    }
    assert profile.keys() == groups.keys()
    for group, values in groups.items():
        row = profile[group]
        lengths = [len(value) for value in values if isinstance(value, list)]
        samples = [
            value[0] if isinstance(value, list) and value else value for value in values
        ]
        assert row.documents == len(values)
        assert (row.min_length, row.max_length) == (
            min(lengths, default=None),
            max(lengths, default=None),
        )
        assert row.child_keys == ",".join(
            sorted({key for item in samples if isinstance(item, dict) for key in item})
        )
        previews = [
            (value if isinstance(value, str) else json.dumps(value))[:80]
            for value in values
        ]
        assert row.preview in (
            [None] if row.json_kind in ("object", "array") else previews
        )


def test_scoreboard_export_preserves_events(spark, tables, tmp_path):
    def to_string_or_none(value):
        return (
            (str(value) or None)
            if JSON_TYPE_NAMES[type(value)] in ("string", "number")
            else None
        )

    expected = []
    for response, document in parse_valid_responses(tables):
        if response["endpoint"] == "scoreboard" and isinstance(
            document.get("events"), list
        ):
            for index, element in enumerate(document["events"]):
                event = element if isinstance(element, dict) else {}
                expected.append(
                    {
                        "response_id": response["response_id"],
                        "event_no": index,
                        "league": response["league"],
                    }
                    | {
                        f"event_{name}": to_string_or_none(event.get(name))
                        for name in ("id", "date", "name")
                    }
                    | {
                        f"{name}_json": json.dumps(event.get(name), sort_keys=True)
                        for name in NESTED_FIELDS
                    }
                )

    exported = to_records(
        queries.scoreboard_events_export(spark, tables, str(tmp_path))
    )
    for row in exported:
        for name in (f"{field}_json" for field in NESTED_FIELDS):
            row[name] = json.dumps(json.loads(row[name] or "null"), sort_keys=True)
    assert_same_rows(exported, expected)

    event_names = []
    for part_path in Path(get_latest_release(spark, str(tmp_path)).path("events")).glob(
        "*.csv"
    ):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            event_names += [row["event_name"] for row in csv.DictReader(csv_file)]
    assert sorted(event_names) == sorted(row["event_name"] or "" for row in expected)


def test_request_failures_are_isolated(spark, tmp_path):
    def fake_get(url, timeout):
        if url.endswith("slow"):
            raise TimeoutError(f"after {timeout} seconds")
        if url.endswith("odd"):
            raise RuntimeError("anything")
        return (503, "busy") if url.endswith("down") else (200, url)

    service = HttpService(
        "stand-in/{league}/{endpoint}", pause_seconds=0, wave_size=3, get=fake_get
    )
    responses_df = fetch_documents(
        requests(spark, "up/1?", "slow", "down", "odd"), service, str(tmp_path)
    )
    assert {
        row.endpoint: (row.status, row.body, row.error)
        for row in responses_df.collect()
    } == {
        "up/1?": (200, "stand-in/a%20b/up/1%3F", None),
        "slow": (None, None, "TimeoutError: after 10.0 seconds"),
        "down": (503, "busy", "HTTP 503"),
        "odd": (None, None, "RuntimeError: anything"),
    }
    assert len(list(tmp_path.iterdir())) == 2


def test_roster_fetch_records_error_for_each_failed_request(spark, tmp_path):
    responses = {
        "fine": (200, '{"a": "😀"}'),
        "slow": (None, None),
        "down": (503, "{}"),
        "cut": (200, '{"a": '),
    }
    teams = [{"team": {"id": team}} for team in (*responses, "unknown", "fine", None)]
    routes = {f"teams/{team}/roster": response for team, response in responses.items()}
    routes["teams"] = (200, json.dumps({"sports": [{"leagues": [{"teams": teams}]}]}))
    log = [
        {"league": "a", "endpoint": path, "status": status, "body": body}
        for path, (status, body) in routes.items()
    ]
    tables = write_tables(tmp_path, api_responses=add_row_ids(log, "response_id"))
    output = f"{tmp_path}/rosters"

    assert {
        row.team_id: tuple(row[2:])
        for row in queries.roster_fetch(spark, tables, output).collect()
    } == {
        "fine": (200, "ok", 10),
        "slow": (None, "timeout", None),
        "down": (503, "http_error", None),
        "cut": (200, "bad_json", None),
        "unknown": (404, "http_error", None),
    }
    errors = collect_as_map(
        get_latest_release(spark, output).read("failed_requests"), "team_id", "error"
    )
    assert errors == {
        "slow": "no reply",
        "down": "HTTP 503",
        "cut": "not a JSON object",
        "unknown": "HTTP 404",
    }


def test_restart_fetches_only_missing_responses(spark, tmp_path):
    service = HttpService(f"{tmp_path.as_uri()}/{{endpoint}}", pause_seconds=0)
    log_path = str(tmp_path / "replies")
    (tmp_path / "one").write_text("first run")
    fetch_documents(requests(spark, "one", "silent"), service, log_path)

    for name in ("one", "silent", "two"):
        (tmp_path / name).write_text("second run")
    responses_df = fetch_documents(
        requests(spark, "one", "silent", "two"), service, log_path
    )
    bodies = sorted((row.endpoint, row.body) for row in responses_df.collect())
    assert bodies == [
        ("one", "first run"),
        ("silent", "second run"),
        ("two", "second run"),
    ]
    assert collect_as_map(
        read_response_log(spark, log_path), "response_id", "status"
    ) == {1: 200, 2: None, 3: 200, 4: 200}


def test_large_compressible_bodies_are_not_broadcast(spark, tmp_path):
    requests_df = spark.range(200).selectExpr(
        "id AS response_id", "'a' AS league", "string(id) endpoint", "'' parameters"
    )
    # Synthetic data: 20 MB of responses that compress to well below Spark's broadcast threshold.
    log_df = requests_df.selectExpr(
        "*",
        "now() AS fetched_at",
        "200 AS status",
        "rpad(endpoint, 100000, '.') AS body",
    )
    log_df.write.parquet(f"{tmp_path}/log")
    service = ReplayService(spark.read.parquet(f"{tmp_path}/log"))
    assert "body" not in get_broadcast_columns(service.answer(requests_df))

    large_requests_df = spark.range(200_000).selectExpr(
        "'a' AS league", "string(id) AS endpoint", "'' AS parameters"
    )
    responses_df = fetch_documents(
        large_requests_df.filter("int(endpoint) <= 200"), service, f"{tmp_path}/replies"
    )
    assert "body" not in get_broadcast_columns(responses_df)
    sizes_df = responses_df.selectExpr("int(endpoint)", "status", "length(body)")
    assert sorted(sizes_df.collect()) == [
        *((key, 200, 100_000) for key in range(200)),
        (200, 404, None),
    ]


def test_live_ingest_runs_end_to_end_and_resumes(spark, tmp_path):
    entries = [{"team": {"id": "1"}, "stats": [{"name": "wins", "value": 9}]}]
    bodies = {
        "a/teams?limit=50": make_teams_body(
            {"id": "1", "displayName": "Otters"}, {"id": "2"}, {"id": "3"}
        ),
        "a/standings": json.dumps(
            {"children": [{"children": [{"standings": {"entries": entries}}]}]}
        ),
        "a/scoreboard?dates=2026+09&week=1": '{"events": [{"id": "007"}, {}]}',
        "a/teams/1/roster": '{"athletes": [{"items": [{"id": "x"}, {"id": "y"}]}]}',
        "a/teams/3/roster": '{"athletes": ',
    }

    def ingest(body_by_url):
        service = HttpService(
            "{league}/{endpoint}",
            pause_seconds=0,
            get=lambda url, timeout: (200, body_by_url[url]),
        )
        parameters = {
            "teams": {"limit": 50},
            "scoreboard": {"week": 1, "dates": "2026 09"},
        }
        result_df = queries.api_live_ingest_job(
            spark, {}, str(tmp_path), service, ["a"], parameters
        )
        return {row.endpoint: row[2:] for row in result_df.collect()}

    expected_first_run = {
        "teams": (200, "ok", 3, 1),
        "standings": (200, "ok", 1, 1),
        "scoreboard": (200, "ok", 2, 2),
        "teams/1/roster": (200, "ok", 2, 2),
        "teams/2/roster": (None, "timeout", 0, 0),
        "teams/3/roster": (200, "bad_json", 0, 0),
    }
    assert ingest(bodies) == expected_first_run
    retry_bodies = {"a/teams/2/roster": '{"athletes": [{"items": [{"id": "z"}]}]}'}
    assert ingest(retry_bodies) == expected_first_run | {
        "teams/2/roster": (200, "ok", 1, 1)
    }

    release = get_latest_release(spark, str(tmp_path))
    assert collect_as_map(release.read("rosters"), "player_id", "display_name") == {
        "x": "Otters",
        "y": "Otters",
        "z": None,
    }
    assert collect_as_map(release.read("team_standings"), "team_id", "wins") == {"1": 9}
    assert collect_as_map(release.read("failed_requests"), "endpoint", "error") == {
        "teams/3/roster": "not a JSON object"
    }
    read_response_log(spark, f"{tmp_path}/replies").write.parquet(
        f"{tmp_path}/api_responses"
    )
    assert queries.api_rosters_flat(spark, str(tmp_path)).count() == 3


def test_deduplicates_games_keeping_latest_version(spark, tmp_path):
    def make_event(event_id, event_date, completed, *competitors):
        competitor_records = [
            dict(zip(("homeAway", "id", "score"), competitor))
            for competitor in competitors
        ]
        competitions = [
            {"attendance": 100, "competitors": competitor_records},
            {"attendance": 5},
        ]
        return {
            "id": event_id,
            "date": event_date,
            "status": {"completed": completed},
            "competitions": competitions,
        }

    old_events = [
        make_event("1", "2026-09-01", False),
        make_event(2, "2026-02-30", True, ("home", 7, 3), ("away", "8", "003")),
    ]
    new_events = [make_event("1", "2026-09-02", False), make_event(None, "", True)]
    new_events += [
        make_event(
            "1",
            "2026-09-03T18:00Z",
            True,
            ("away", "7", "21"),
            ("home", "8", "9"),
            ("home", "9", "99"),
        )
    ]
    new_events += [
        make_event("3", "2026-9-3", "true", ("home", "7", "-1"), ("Away", "8", "1"))
    ]
    teams = make_teams_body(
        {"id": "7", "displayName": "otters"}, {"id": "7", "displayName": "Tides"}
    )
    responses = [
        ("scoreboard", json.dumps({"events": events}))
        for events in (old_events, new_events)
    ]
    tables = write_response_log(
        tmp_path, *responses, ("scoreboard", "{"), ("teams", teams)
    )
    output = f"{tmp_path}/out"

    assert sorted(
        row[1:]
        for row in queries.scoreboard_season_job(spark, tables, output).collect()
    ) == [
        ("1", 2, date(2026, 9, 3), True, 100, "8", None, 9, "7", "Tides", 21, "away"),
        ("2", 1, None, True, 100, "7", "Tides", 3, "8", None, 3, "tie"),
        ("3", 2, None, False, 100, "7", "Tides", None, None, None, None, None),
    ]
    release = get_latest_release(spark, output)
    assert collect_as_map(
        release.read("failed_responses"), "response_id", "outcome"
    ) == {3: "bad_json"}
    assert release.read("events_without_id").collect() == [(2, "a", 1)]
