"""Tests for CSV and JSON ingestion and fault-tolerant output writes."""

import csv
import gzip

import pytest

from cohortlens import execution
from cohortlens.functions.literals import from_records
from cohortlens.plans.advertising.queries import ad_history_job
from cohortlens.plans.seasons.queries import season_dashboard_job
from cohortlens.sources.delimited import MULTI_LINE_SETTING, read_csv, write_csv
from cohortlens.sources.identity import IdentityTable
from cohortlens.sources.release import FILE_FORMATS, get_latest_release, publish
from cohortlens.sources.tables import input_problems, load_table, read_table
from tests.awkward import TEXTS
from tests.support import assert_same_rows, column, get_physical_plan

pytestmark = pytest.mark.filterwarnings("ignore:.*lacks the columns")


def write_lines(path, *rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


@pytest.mark.parametrize(
    "name", ["appearances", "broadcasts", "player_contracts", "ops_costs"]
)
def test_csv_and_parquet_inputs_load_same_rows(spark, awkward_tables, tmp_path, name):
    parquet_df = read_table(spark, awkward_tables, name)
    write_csv(
        parquet_df.select(*reversed(parquet_df.columns)).repartition(2),
        f"{tmp_path}/{name}",
    )
    assert_same_rows(
        load_table(spark, str(tmp_path), name),
        load_table(spark, awkward_tables, name),
        tolerance=0,
    )


def test_reads_spreadsheet_export_without_preprocessing(spark, tmp_path):
    path = write_lines(
        tmp_path / "Winter Bowl.csv",
        [
            "Date",
            "Game",
            "Winning team",
            "Cost Per 30s Ad",
            "Average U.S. Viewers",
            "Attendance",
            "Network",
        ],
        [
            "1/15/71",
            "V",
            'The "Otters",\nSenior',
            "72,500",
            "46,040,000",
            "79204.0",
            "A/B",
        ],
        ["1/16/72", "VI", "Herons", "n/a", "56,640,000", "", "A"],
        ["2/4/2018", "LII", "Tides", "5,000,000", "103,400,000", "67,612", "B"],
    )
    selected_columns = [
        "row_id",
        "year",
        "winning_team",
        "ad_cost",
        "attendance",
        "network",
    ]
    finals_df = ad_history_job(spark, {"broadcasts": path})
    assert {row.competition for row in finals_df.collect()} == {"Winter Bowl"}
    assert sorted(map(tuple, finals_df.select(*selected_columns).collect())) == [
        (1, 1971, 'The "Otters",\nSenior', 72_500, 79_204, "A/B"),
        (3, 2018, "Tides", 5_000_000, 67_612, "B"),
    ]


@pytest.mark.parametrize("multi_line", ["true", "false"])
def test_missing_row_ids_are_assigned_in_file_order(
    spark, tmp_path, scattered, configure, multi_line
):
    configure(
        {MULTI_LINE_SETTING: multi_line, "spark.sql.files.maxPartitionBytes": "64"}
    )
    for part in range(3):
        write_lines(
            tmp_path / f"{part}.csv",
            ["wins"],
            *([wins] for wins in range(part * 40, part * 40 + 40)),
        )
    seasons_df = read_table(spark, {"team_seasons": str(tmp_path)}, "team_seasons")
    assert column(seasons_df, "row_id", "wins") == list(range(1, 121))


@pytest.mark.parametrize(
    ("last_note", "is_stored"),
    [('a "b", c' * 5000, False), ('a\n"b"', True)],
    ids=["one", "two"],
)
def test_large_csv_is_partitioned_even_with_multiline_fields(
    spark, tmp_path, configure, last_note, is_stored
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    rows = [(str(i), "x, y") for i in range(3000)] + [("last", last_note)]
    df = read_csv(
        spark,
        write_lines(tmp_path / "notes.csv", ["id", "note"], *rows),
        infer_types=False,
    )
    assert execution.partition_count(df) > 1
    assert ("FileScan csv" not in get_physical_plan(df)) == is_stored
    assert sorted(df.collect()) == sorted(rows)


def test_reads_csv_files_recursively(spark, tmp_path):
    for season in (2024, 2025):
        (tmp_path / str(season)).mkdir()
        write_lines(tmp_path / str(season) / "export.csv", ["season"], [season])
    assert column(
        read_table(spark, {"team_seasons": tmp_path}, "team_seasons"),
        "season",
        "row_id",
    ) == [2024, 2025]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    path = write_lines(tmp_path / "any.csv", ["a.b", "c"], [1, 0.5])
    assert read_csv(spark, path).dtypes == [("a.b", "int"), ("c", "double")]


def test_missing_input_or_unrecognised_schema_raises(spark, tmp_path):
    for source in (str(tmp_path), {}):
        with pytest.raises(FileNotFoundError, match="appearances"):
            read_table(spark, source, "appearances")
    with pytest.raises(ValueError, match="none of the columns"):
        read_table(
            spark,
            {"appearances": write_lines(tmp_path / "other.csv", ["x"], [1])},
            "appearances",
        )


def test_input_problems_distinguishes_malformed_from_blank_values(spark, tmp_path):
    rows = [["p", 1, "ninety", 1], ["q", 2, "", " "], ["r", 3, "4.5", "1,000"]]
    source = {
        "appearances": write_lines(
            tmp_path / "a.csv", ["player_id", "goal", "Minutes played", "shots"], *rows
        )
    }
    with pytest.warns(UserWarning, match="lacks the columns .*goals"):
        read_table(spark, source, "appearances")
    problems = {
        row[1:3]: row[3:]
        for row in input_problems(spark, source, "appearances").collect()
    }
    assert {
        key: details for key, details in problems.items() if key[0] != "absent_column"
    } == {
        ("unreadable_cells", "minutes_played"): (2, "4.5"),
        ("unknown_column", "goal"): (None, None),
    }
    assert ("absent_column", "goals") in problems and (
        "absent_column",
        "row_id",
    ) not in problems


def test_job_publishes_csv_input_problems(spark, tmp_path):
    path = write_lines(
        tmp_path / "Cup.csv", ["Date", "Attendance"], ["1/15/71", "sold out"]
    )
    ad_history_job(spark, {"broadcasts": path}, f"{tmp_path}/out")
    (problem,) = (
        get_latest_release(spark, f"{tmp_path}/out")
        .read("input_problems")
        .dropna()
        .collect()
    )
    assert problem == ("broadcasts", "unreadable_cells", "attendance", 1, "sold out")


def test_every_document_in_directory_is_parsed_or_reported(spark, tmp_path):
    body = b'{\n"raw": {"games": [{"season": 2024, "capacity_pct": 0.5, "attendance": 1234567}]}\n}'
    # The last three files are intentionally invalid.
    files = {
        "Alda State.json": body,
        "St. B.JSON": body,
        "C+D 5%.json.gz": gzip.compress(body),
    }
    files |= {
        "empty.json": b"",
        "cut.json.gz": gzip.compress(body)[:20],
        "notes.txt": b"{}",
    }
    input_dir = tmp_path / "documents"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    season_dashboard_job(spark, {"season_documents": input_dir}, output_dir)

    release = get_latest_release(spark, output_dir)
    trend = sorted(row[1:] for row in release.read("capacity_by_season").collect())
    assert trend == [
        (school, 2024, 1, 0.5) for school in ("Alda State", "C+D 5%", "St. B")
    ]
    assert sorted(
        row.school for row in release.read("unreadable_documents").collect()
    ) == ["cut", "empty", "notes"]
    assert {row.attendance_label for row in release.read("headlines").collect()} == {
        "1,234,567"
    }


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_release_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        *TEXTS,
        None,
        " ",
        "\r",
        '"',
        '""',
        "#note",
        "a\x00b",
        "\\N",
        "null",
        "\uffff",
    ]
    rows = [(text, [text], 0.1) for text in texts]
    df = from_records(spark, rows, "text string, list array<string>, share double")
    with publish(spark, str(tmp_path), file_format) as release:
        release.write("table", df)
    assert_same_rows(release.read("table"), df, tolerance=0)


def test_failed_publish_preserves_previous_release(spark, tmp_path):
    def publish_range(row_count, select_expr):
        with publish(spark, str(tmp_path)) as release:
            release.write(f"only_in_{row_count}", spark.range(row_count))
            release.write(
                "numbers", lambda: spark.range(row_count).selectExpr(select_expr)
            )

    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, str(tmp_path))
    publish_range(3, "id")
    with pytest.raises(Exception, match="stopped"):
        publish_range(4, "IF(id < 3, id, raise_error('stopped')) AS id")
    assert get_latest_release(spark, str(tmp_path)).read("numbers").count() == 3

    publish_range(5, "id")
    assert get_latest_release(spark, str(tmp_path)).names() == ["numbers", "only_in_5"]
    assert get_latest_release(spark, str(tmp_path)).read("numbers").count() == 5


def test_surrogate_keys_stay_contiguous_after_uncommitted_write(
    spark, tmp_path, scattered
):
    def append_keys(*keys):
        batch_df = from_records(spark, [[key] for key in keys], "key int")
        table = IdentityTable(spark, str(tmp_path), batch_df.schema, "key")
        table.append(table.unseen(batch_df))
        return sorted(map(tuple, table.read().collect()), key=lambda row: row[1])

    initial_rows = [(10, 1, 1), (20, 2, 1), (30, 3, 1)]
    assert append_keys(30, 10, 20, 10) == initial_rows
    assert append_keys(30, 10, 20) == initial_rows
    spark.range(9).write.parquet(f"{tmp_path}/000002-00000000")
    assert append_keys(40, 20, 5) == [*initial_rows, (5, 4, 2), (40, 5, 2)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert execution.new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert (
        "ReliableCheckpointRDD"
        in execution.checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://localhost:7077"])
def test_cluster_does_not_fall_back_to_local_temp_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution._create_temp_dir(master)
