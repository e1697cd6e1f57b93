"""End-to-end tests for job outputs and the CLI."""

import pytest

from cohortlens.catalog import discover_entry_points
from cohortlens.cli import main
from cohortlens.plans.operations import queries as operations
from cohortlens.plans.operations.reports import BUSINESS_REPORTS
from cohortlens.plans.operations.schema import FEED_BY_TABLE, TABLES, Staging, feed_key
from cohortlens.sources.release import get_latest_release
from tests.support import (
    assert_same_rows,
    collect_as_map,
    add_row_ids,
    to_records,
    run_sql,
    get_reference_sql,
    write_tables,
)

# For each job, maps every output table to the standalone report it must match, or None if there is none.
EXPECTED_JOB_OUTPUTS = {
    "ad_history_job": {
        "missing_values": None,
        "quarantine": "ad_rejected_rows",
        "finals": "ad_history_job",
        "key_facts": "ad_key_facts",
        "costliest_finals": "costliest_broadcasts",
        "network_costs": "network_ad_costs",
    },
    "api_roster_export_job": {
        "skipped_teams": "roster_skipped_teams",
        "rosters": None,
        "roster_summary": "roster_team_summary",
        "position_counts": "roster_position_counts",
        "experience_correlations": "experience_win_correlation",
    },
    "api_standings_export_job": {
        "failed_responses": None,
        "team_standings": None,
        "rankings": "standings_rankings",
        "group_means": "conference_division_means",
    },
    "league_business_job": {
        "pricing_and_efficiency": "league_business_job",
        "revenue_mix": "revenue_mix",
        "market_income_trend": "market_income_trend",
        "payroll_win_trend": "payroll_win_trend",
        "salary_performance_residuals": "salary_performance_residuals",
        "best_contract_per_team": "best_contract_per_team",
    },
    "season_dashboard_job": {
        "unreadable_documents": None,
        "headlines": "season_dashboard_job",
        "revenue": "season_revenue_breakdown",
        "opponents": "opponent_attendance",
        "capacity_by_season": "season_capacity_trend",
    },
    "summary_dashboard_job": {
        "ad_series": "ad_history_job",
        "network_means": None,
        "tiles": "summary_dashboard_job",
        "top_players": None,
        "position_means": "position_market_value",
        "value_scatter": "top_players_by_value",
    },
    "team_exploration_job": {
        "missing_values": "appearance_column_profile",
        "numeric_summary": "appearance_numeric_summary",
        "team_profiles": "team_exploration_job",
        "correlation_matrix": "team_correlation_matrix",
        "pairwise_trends": "team_pairwise_trends",
    },
    "team_value_regression_job": {
        "exposure_confound": "team_exposure_confound",
        "team_means": "team_appearance_means",
        "feature_screening": "team_feature_screening",
        "redundant_pairs": "team_redundant_pairs",
        "inflation_factors": None,
        "coefficients": None,
        "residuals": None,
        "metrics": None,
    },
    "transfer_value_job": {
        "missing_values": "appearance_column_profile",
        "numeric_summary": "appearance_numeric_summary",
        "position_counts": None,
        "players": "transfer_value_job",
        "top_players": "top_players_by_value",
        "position_means": "position_market_value",
        "elite_scorers": "elite_scorers",
    },
}


@pytest.mark.parametrize("job", EXPECTED_JOB_OUTPUTS)
def test_job_publishes_expected_tables(spark, awkward_tables, tmp_path, scattered, job):
    entry_points = discover_entry_points()
    entry_points[job](spark, awkward_tables, str(tmp_path))
    release = get_latest_release(spark, str(tmp_path))
    assert set(release.names()) == set(EXPECTED_JOB_OUTPUTS[job])
    for table, report in EXPECTED_JOB_OUTPUTS[job].items():
        if report:
            # The season headlines have an extra label column that the job does not return; the source tests cover it.
            published_df = release.read(table).drop("attendance_label")
            assert_same_rows(
                published_df,
                run_sql(awkward_tables, get_reference_sql(entry_points[report])),
            )
        else:
            assert not release.read(table).isEmpty()


@pytest.fixture(scope="module")
def mart(spark, sample_tables, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("mart"))
    operations.event_mart_job(spark, sample_tables, output, database="event_mart")
    return get_latest_release(spark, output)


def test_mart_assigns_sequential_surrogate_keys_and_remaps_foreign_keys(
    spark, sample_tables, mart
):
    staging = Staging(spark, sample_tables)
    quarantine = mart.read("quarantine").collect()
    views = {name: spark.table(f"event_mart.{name}").collect() for name in TABLES}
    loaded_rows = {
        name: {row[spec.key]: row for row in views[name]}
        for name, spec in TABLES.items()
    }
    for name, spec in TABLES.items():
        staged_rows = {row.source_id: row for row in staging[name].collect()}
        rejected_ids = [
            row.source_id for row in quarantine if row.mart_table == name and row.reason
        ]
        assert sorted(loaded_rows[name]) == list(range(1, len(loaded_rows[name]) + 1))
        assert sorted(
            [row.source_id for row in loaded_rows[name].values()] + rejected_ids
        ) == sorted(staged_rows)
        for key in spec.foreign_keys:
            for row in loaded_rows[name].values():
                assert (
                    loaded_rows[key.parent][row[key.name]].source_id
                    == staged_rows[row.source_id][key.name]
                )


def test_mart_reports_cover_exactly_the_loaded_records(sample_tables, mart, tmp_path):
    rejected = {
        (FEED_BY_TABLE[row.mart_table], row.source_id)
        for row in mart.read("quarantine").collect()
    }
    key_by_feed = {FEED_BY_TABLE[table]: feed_key(table) for table in TABLES}
    accepted = {
        feed: [
            row
            for row in to_records(run_sql(sample_tables, f"FROM {feed}"))
            if (feed, row[key]) not in rejected
        ]
        for feed, key in key_by_feed.items()
    }
    clean_feeds = write_tables(tmp_path, **accepted)
    department_keys = collect_as_map(
        mart.read("dim_department"), "source_id", "department_id"
    )
    for report in BUSINESS_REPORTS:
        expected = to_records(
            run_sql(clean_feeds, get_reference_sql(getattr(operations, report)))
        )
        for row in expected:
            if "department_id" in row:
                row["department_id"] = department_keys[row["department_id"]]
        assert_same_rows(mart.read(report), expected)


def test_gate_rejection_cascades_to_ticket_tiers_and_sales(spark, tmp_path):
    gate = {"mart_table": "dim_gate", "gate_name": "x" * 21, "max_capacity_per_hour": 1}
    tier = {
        "mart_table": "dim_ticket_tier",
        "tier_name": "Upper",
        "face_value": 1,
        "gate_id": 1,
    }
    sale = {
        "mart_table": "fact_ticket_sales",
        "tier_id": 2,
        "quantity_sold": 1,
        "gross_revenue": 1,
    }
    members = [{"member_id": 1, **gate}, {"member_id": 2, **tier}]
    tables = write_tables(
        tmp_path, ops_dimensions=members, ops_revenue=[{"record_id": 1, **sale}]
    )
    operations.event_mart_job(spark, tables, f"{tmp_path}/mart")
    assert collect_as_map(
        get_latest_release(spark, f"{tmp_path}/mart").read("quarantine"),
        "mart_table",
        "reason",
    ) == {
        "dim_gate": "gate_name: length; zone: not_null",
        "dim_ticket_tier": "gate_id: foreign_key",
        "fact_ticket_sales": "tier_id: foreign_key",
    }


def test_cli_lists_all_entry_points(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_entry_points()
    )


def test_cli_runs_jobs_and_reports(spark, small_tables, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("cohortlens.cli.build_session", lambda: spark)
    main(
        [
            "run",
            "scoreboard_events_export",
            "--input",
            small_tables,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    assert get_latest_release(spark, str(tmp_path)).names() == ["events"]

    table_arg = f"team_seasons={small_tables}/team_seasons.parquet"
    main(
        [
            "run",
            "payroll_win_trend",
            "--table",
            table_arg,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert (
        get_latest_release(spark, str(tmp_path)).read("payroll_win_trend").count() == 1
    )
    assert "intercept" in capsys.readouterr().out

    main(
        [
            "run",
            "market_value_histogram",
            "--input",
            small_tables,
            "--output",
            str(tmp_path),
            "--set",
            "bins=3",
        ]
    )
    assert (
        get_latest_release(spark, str(tmp_path)).read("market_value_histogram").count()
        == 6
    )


def test_cli_keeps_numeric_team_name_as_string(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("cohortlens.cli.build_session", lambda: spark)
    rows = add_row_ids([{"player_id": team, "team": team} for team in ("1860", "Alda")])
    main(
        [
            "run",
            "team_head_to_head",
            "--input",
            write_tables(tmp_path, appearances=rows),
            "--set",
            "team=1860",
        ]
    )
    assert capsys.readouterr().out.count("|1860|") == 5


@pytest.mark.parametrize(
    "arguments", [["no_such_report"], ["revenue_mix", "--set", "no_such_parameter=1"]]
)
def test_cli_rejects_unknown_report_or_parameter(capsys, arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--input", "anywhere"])
    assert "no_such" in capsys.readouterr().err
