"""Test the box score and career stats jobs with stub services and hand-computed expected results."""

import json

import pytest

from cohortlens.cli import main
from cohortlens.functions.literals import from_records
from cohortlens.plans.service.queries import api_box_score_job, api_career_stats_job
from cohortlens.sources.release import get_latest_release
from cohortlens.sources.service import HttpService, as_service, read_response_log
from tests.support import collect_as_map


def make_stub_service(responses):
    """Build a service that serves canned responses. URLs missing from ``responses`` raise, simulating no response."""
    return HttpService(
        "{league}/{endpoint}",
        pause_seconds=0,
        connections=2,
        get=lambda url, timeout: responses[url],
    )


def summary(*teams):
    def make_player(player_id, name, *statistics):
        return {
            "id": player_id,
            "name": name,
            "statistics": [dict(zip(("name", "value"), pair)) for pair in statistics],
        }

    team_payloads = [
        {"name": name, "players": [make_player(*player) for player in players]}
        for name, *players in teams
    ]
    return 200, json.dumps({"teams": team_payloads})


def record(name, *entries):
    seasons = [
        {
            "id": entry_id,
            "season": season,
            "team": team,
            "salary_m": salary,
            "statistics": {"ppg": ppg, "per": per},
        }
        for entry_id, season, team, ppg, per, salary in entries
    ]
    return 200, json.dumps({"league": "north", "name": name, "seasons": seasons})


def test_box_score_job_builds_stats_and_retries_only_timeouts_on_restart(
    spark, tmp_path
):
    box_score = summary(
        (
            "Otters",
            (7, "Ada", ("goals", 9)),
            ("8", "", ("goals", 5), ("xg", 0.1), ("goals", 1.0), (None, 4)),
        ),
        (
            None,
            ("9", None, ("goals", 2**53 + 1), ("xg", "n/a")),
            (None, "Unknown", ("goals", 30)),
            ("10", "Bo"),
        ),
        ("Otters", ("7", "Ada", ("goals", 2), ("xg", 0.2), ("shots", None))),
    )
    responses = {
        "cup/summary?event=a+%26+b": box_score,
        "cup/summary?event=off": summary(),
    }
    responses |= {
        "cup/summary?event=cut": (200, '{"teams": ['),
        "cup/summary?event=gone": (404, box_score[1]),
    }
    games_df = from_records(
        spark,
        zip(["a & b", "a & b", "off", "cut", "gone", "slow", None]),
        "match_id string",
    )
    output_dir = str(tmp_path)
    expected = [
        ("a & b", "10", None, "Bo", {}, 2**53 + 1, 2**53 + 4),
        ("a & b", "7", "Otters", "Ada", {"goals": 2, "xg": 0.2}, 3, 2**53 + 4),
        ("a & b", "8", "Otters", "", {"goals": 1, "xg": 0.1}, 3, 2**53 + 4),
        ("a & b", "9", None, None, {"goals": 2**53}, 2**53 + 1, 2**53 + 4),
    ]
    assert (
        sorted(
            api_box_score_job(
                spark, {}, output_dir, make_stub_service(responses), games_df, "cup"
            ).collect()
        )
        == expected
    )

    release = get_latest_release(spark, output_dir)
    assert {row[:3]: row[3:] for row in release.read("team_totals").collect()} == {
        ("a & b", "Otters", "goals"): (3, 2),
        ("a & b", "Otters", "xg"): (0.3, 2),
        ("a & b", None, "goals"): (2**53, 1),
    }
    assert release.read("players_without_id").collect() == [
        ("a & b", 1, 1, None, "Unknown")
    ]
    assert {
        row.match_id: (row.outcome, row.error)
        for row in release.read("failed_requests").collect()
    } == {
        "cut": ("bad_json", "not a JSON object"),
        "gone": ("http_error", "HTTP 404"),
        "slow": ("timeout", "KeyError: 'cup/summary?event=slow'"),
    }

    retry_responses = dict.fromkeys(
        [*responses, "cup/summary?event=slow"], summary(("Herons", ("1", "Cy")))
    )
    player_stats_df = api_box_score_job(
        spark, {}, output_dir, make_stub_service(retry_responses), games_df, "cup"
    )
    assert sorted(player_stats_df.collect()) == [
        *expected,
        ("slow", "1", "Herons", "Cy", {}, 0, 0),
    ]
    assert read_response_log(spark, f"{output_dir}/replies").count() == 6


def test_career_stats_job_aggregates_season_entries(spark, tmp_path):
    ada_seasons = [
        (9, 2023, "Tides", 99, 99, 99),
        (2, 2023, "Otters", None, 20.5, 1.5),
        (1, 2022, "Otters", 10, 20.5, None),
    ]
    ada_seasons += [
        (3, None, "Herons", 50, 50, 50),
        (4, 2025, None, 15, 3, 2),
        (None, 2025, "Late", 1, 1, 1),
    ]
    responses = {
        "/athletes/1": record("Ada", *ada_seasons),
        "/athletes/2": record("Bo", (5, None, "Otters", 1, 1, 1)),
        "/athletes/3": (
            200,
            record("", (6, 2024, "", "many", None, 7))[1].replace("7", "1e999"),
        ),
        "/athletes/4": (500, "{}"),
    }
    athletes_df = spark.range(1, 5).toDF("athlete_id")
    assert sorted(
        api_career_stats_job(
            spark, {}, str(tmp_path), make_stub_service(responses), athletes_df
        ).collect()
    ) == [
        (
            1,
            "north",
            "Ada",
            3,
            2022,
            2025,
            1,
            None,
            12.5,
            None,
            None,
            pytest.approx(44 / 3),
            3.5,
            2022,
        ),
        (2, "north", "Bo", 0, None, None, 0, None, None, None, None, None, None, None),
        (3, "north", "", 1, 2024, 2024, 1, "", None, None, None, None, None, None),
    ]
    release = get_latest_release(spark, str(tmp_path))
    is_counted_by_entry = collect_as_map(
        release.read("season_entries"), "entry_id", "is_counted"
    )
    assert is_counted_by_entry == {
        1: True,
        2: True,
        4: True,
        6: True,
        3: False,
        5: False,
        9: False,
        None: False,
    }
    assert collect_as_map(release.read("failed_requests"), "athlete_id", "error") == {
        4: "HTTP 500"
    }


def test_cli_accepts_id_csv_and_service_config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cohortlens.cli.build_session", lambda: spark)
    (tmp_path / "athletes").mkdir()
    (tmp_path / "athletes" / "007").write_text(
        record("Ada", (1, 2022, "Otters", 10, 20, 1))[1]
    )
    (tmp_path / "ids.csv").write_text("Athlete ID\n007\n")
    service_config = json.dumps(
        {
            "url": f"{tmp_path.as_uri()}/{{endpoint}}",
            "pause_seconds": 0,
            "timeout_seconds": 1,
        }
    )
    table_arg = f"athletes={tmp_path}/ids.csv"
    output_dir = f"{tmp_path}/out"
    main(
        [
            "run",
            "api_career_stats_job",
            "--table",
            table_arg,
            "--output",
            output_dir,
            "--set",
            f"service={service_config}",
        ]
    )
    assert collect_as_map(
        get_latest_release(spark, output_dir).read("careers"),
        "athlete_id",
        "career_ppg",
    ) == {"007": 10}


def test_as_service_sets_default_timeout_and_pause_and_rejects_none():
    service = as_service("https://host/{league}/{endpoint}")
    assert (service.timeout_seconds, service.pause_seconds) == (10, 0.2)
    with pytest.raises(ValueError, match="needs a service"):
        as_service(None)
