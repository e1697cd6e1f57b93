"""Tests for the physical plan properties that let queries scale to large inputs."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from cohortlens.catalog import discover_entry_points
from cohortlens.execution import broadcast_if_small
from cohortlens.operators.forest import ForestSettings
from cohortlens.operators.percentiles import percentile_rank
from cohortlens.operators.ranking import number_rows, running_total
from cohortlens.operators.rollup import join_summary, summarise
from tests.support import get_physical_plan

JSON_PARSE_PLAN_FRAGMENT = "coalesce(transform(array(from_json(ArrayType(VariantType"

# Entry points that compute row numbers, ranks or totals within groups of unbounded size.
RANKING_QUERIES = [
    "appearance_numeric_summary",
    "appearance_value_counts",
    "budget_variance",
    "elite_scorers",
    "gate_wait_ranking",
    "position_percentiles",
    "salary_performance_residuals",
    "squad_value_projection",
    "staffing_cost_detail",
    "team_rollup",
]


@pytest.fixture
def plans_behind(spark, monkeypatch):
    """Return a function that combines a result's physical plan with those of earlier checkpoints and Parquet writes."""
    plans, dataframe_cls = [], type(spark.range(1))

    def checkpoint_spy(df, checkpoint=dataframe_cls.checkpoint):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    def parquet_spy(writer, *args, parquet=DataFrameWriter.parquet, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return parquet(writer, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda result_df: "\n".join([*plans, get_physical_plan(result_df)])


@pytest.fixture
def plans_of(spark, small_tables, plans_behind):
    return lambda name, **parameters: plans_behind(
        discover_entry_points()[name](spark, small_tables, **parameters)
    )


@pytest.mark.parametrize("name", RANKING_QUERIES)
def test_ranking_queries_distribute_groups_across_tasks(plans_of, scattered, name):
    plans = plans_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plans)
    assert all(
        "_slice" in window
        for window in re.findall(
            r"windowspecdefinition\(.*?specifiedwindowframe", plans
        )
    )


@pytest.mark.parametrize(
    "name",
    ["gate_scorecard", "mart_orphan_report", "sponsor_revenue", "standings_rankings"],
)
def test_no_forced_broadcast_of_unbounded_tables(plans_of, scattered, name):
    assert "Broadcast" not in plans_of(name)


@pytest.mark.parametrize(("characters", "is_broadcast"), [(10, True), (2**20, False)])
def test_broadcast_depends_on_measured_table_size(
    spark, scattered, characters, is_broadcast
):
    df = spark.range(20).selectExpr("id", f"repeat('x', {characters}) AS text")
    assert (
        "Broadcast"
        in get_physical_plan(spark.range(99).join(broadcast_if_small(df), "id"))
    ) == is_broadcast


@pytest.mark.parametrize(
    "join_back",
    [
        lambda df: join_summary(df, summarise(df, ["v"], {"n": "count(*)"}), ["v"]),
        lambda df: percentile_rank(df, ["cohort"], "v"),
    ],
    ids=["summary", "percentile"],
)
def test_joining_aggregates_on_hot_key_uses_skew_join(
    spark, scattered, configure, join_back
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "md5(string(id)) AS id", "IF(id % 3 = 0, 0, id) AS v"
    )
    joined_df = join_back(skewed_df.selectExpr("*", "v % 2 AS cohort"))
    assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_report_prunes_unused_columns_from_wide_table(plans_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scans = re.findall(r"ReadSchema: struct<(.*)>", plans_of("team_radar"))
    expected = "row_id player_id team market_value_eur goals pass_accuracy distance_covered_km player_rating"
    assert [
        {column.partition(":")[0] for column in scan.split(",")} for scan in scans
    ] == [set(expected.split())]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("api_teams_flat", "EqualTo(endpoint,teams)"),
        ("api_rosters_flat", "LessThan(status,400)"),
        ("roster_fetch", "StringStartsWith(endpoint,teams/)"),
        ("sponsor_revenue", "EqualTo(mart_table,fact_sponsorship_revenue)"),
        ("contract_search", "StringContains(player_name,vane)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plans_of, configure, name, pushed):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert pushed in plans_of(name)


def test_latest_documents_are_parsed_once_after_selection(
    spark, small_tables, plans_behind
):
    rosters_df = discover_entry_points()["api_rosters_flat"](spark, small_tables)
    assert (
        plans_behind(rosters_df).count(JSON_PARSE_PLAN_FRAGMENT)
        == get_physical_plan(rosters_df).count(JSON_PARSE_PLAN_FRAGMENT)
        == 1
    )
    assert not re.search("Exchange|FileScan", get_physical_plan(rosters_df))


@pytest.mark.parametrize(
    "name", ["opponent_attendance", "season_revenue_breakdown", "season_dashboard_job"]
)
def test_season_documents_are_parsed_once_before_any_shuffle(plans_of, configure, name):
    configure({"spark.sql.files.maxPartitionBytes": "256"})
    plan = plans_of(name)
    assert plan.count(JSON_PARSE_PLAN_FRAGMENT) == plan.count("season_documents") == 1
    assert (
        "Exchange"
        not in plan[
            plan.index(JSON_PARSE_PLAN_FRAGMENT) : plan.index("season_documents")
        ]
    )


@pytest.mark.parametrize(
    "place",
    [
        lambda df: number_rows(df, ["id"], ["cohort"]),
        lambda df: running_total(df, ["cohort"], ["id"], "id"),
    ],
    ids=["number_rows", "running_total"],
)
def test_grouped_row_numbers_and_running_totals_shuffle_rows_once(
    spark, scattered, plans_behind, place
):
    plans = plans_behind(
        place(spark.range(1000, numPartitions=4).selectExpr("id", "id % 2 AS cohort"))
    )
    shuffle_inputs = re.findall(r"Exchange (?:hash|range)partitioning.*\n(.*)", plans)
    assert sum("Aggregate" not in node for node in shuffle_inputs) == 1


def test_wide_player_rollup_uses_hash_aggregation(plans_of, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    aggregates = re.findall(r"(\w+)Aggregate\(.*sum\(goals#", plans_of("player_rollup"))
    assert set(aggregates) == {"Hash"}


@pytest.mark.parametrize(
    "name",
    [
        "player_rollup",
        "player_value_scores",
        "team_rollup",
        "top_players_by_value",
        "player_model_features",
    ],
)
def test_match_rows_are_hash_aggregated_before_any_sort(plans_of, name):
    operators = re.findall(r"\b(\w+Aggregate|Sort|Exchange|FileScan)\b", plans_of(name))
    assert {parent for parent, child in pairwise(operators) if child == "FileScan"} == {
        "HashAggregate"
    }


@pytest.mark.parametrize("name", ["ad_key_facts", "contract_overview"])
def test_selecting_first_or_top_row_does_not_sort_input(plans_of, name):
    operators = re.findall(
        r"\b(\w+Aggregate|\w+Join|Sort|Exchange|FileScan)\b", plans_of(name)
    )
    scan_parents = {
        parent for parent, child in pairwise(operators) if child == "FileScan"
    }
    assert {"HashAggregate"} <= scan_parents <= {"HashAggregate", "BroadcastHashJoin"}


def test_distinct_match_count_reads_only_two_columns(plans_of):
    assert "ReadSchema: struct<player_id:string,match_id:string>" in plans_of(
        "player_rollup"
    )


@pytest.mark.parametrize(
    ("name", "parameters", "scans"),
    [
        ("player_valuation_job", {"forest": ForestSettings(trees=2, depth=2)}, 3),
        ("mart_constraint_report", {}, 5),
        ("mart_orphan_report", {}, 6),
        ("scoreboard_season_job", {}, 2),
    ],
)
def test_no_redundant_input_scans(
    plans_of, configure, small_tables, name, parameters, scans
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert plans_of(name, **parameters).count(small_tables) == scans
