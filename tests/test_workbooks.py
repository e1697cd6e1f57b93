from collections import Counter

import pytest

from cohortlens.plans.league import ledgers, queries
from cohortlens.sources.release import get_latest_release
from cohortlens.sources.tables import load_table
from cohortlens.sources.whole_files import LEAGUE_PATTERN_SETTING
from tests.support import (
    assert_same_rows,
    add_row_ids,
    to_records,
    build_workbook,
    write_tables,
)

SHARED_STRINGS_XML = """
    <si><t>player_name</t></si>
    <si><r><t xml:space="preserve"> Ál</t></r><r><rPr/><t>da &amp; Co</t></r><rPh><t>guide</t></rPh></si>
    <si><t>line_x000D_break_x005F_x000D_</t></si>
"""
CONTRACTS_SHEET_XML = """
    <row r="1">
        <c r="A1" t="str"><v>age</v></c><c t="inlineStr"><is><t>ppg</t></is></c><c r="AB1" t="s"><v>0</v></c>
    </row>
    <row r="2"><c r="A2"><v>25.0</v></c><c><f>1/8</f><v>1.25E-1</v></c><c r="AB2" t="s"><v>1</v></c></row>
    <row r="3"><c r="A3" s="4"/></row>
    <row r="7"><c r="A7"><v>25.5</v></c><c r="B7" t="str"><v>12</v></c><c r="AB7" t="s"><v>2</v></c></row>
    <row><c r="A8"><v>1e12</v></c><c r="B8" t="e"><v>#N/A</v></c><c r="AB8"><v>23</v></c></row>
    <row r="9"><c r="B9" t="b"><v>1</v></c><c r="AB9" t="b"><v>1</v></c></row>
    <row r="10"><c r="Z10"><v>1</v></c></row>
"""
TEAMS_SHEET_ROWS = [["city", "arena_capacity"], ["Alda", 900]]
SAMPLE_WORKBOOK = build_workbook(
    {
        "Notes & 東 ": [],
        "Player_Contracts": CONTRACTS_SHEET_XML,
        "Teams": TEAMS_SHEET_ROWS,
    },
    SHARED_STRINGS_XML,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    # The corrupt files are synthetic test data.
    contents = [
        SAMPLE_WORKBOOK,
        None,
        b"",
        SAMPLE_WORKBOOK[:-30],
        b"not a workbook",
        build_workbook({"Player_Contracts": "<row>"}),
    ]
    workbooks = [
        {"league": "a", "file_name": "a.xlsx", "content": content}
        for content in contents
    ]
    return write_tables(
        tmp_path_factory.mktemp("books"),
        league_workbooks=add_row_ids(workbooks, "workbook_id"),
    )


def test_catalog_preserves_sheet_order_and_flags_corrupt_files(spark, tables):
    catalog = sorted(
        map(
            tuple,
            queries.workbook_sheet_catalog(spark, tables).drop("file_name").collect(),
        )
    )
    assert catalog[:3] == [
        (1, 1, "Notes & 東 ", 0, True),
        (1, 2, "Player_Contracts", 5, True),
        (1, 3, "Teams", 1, True),
    ]
    assert catalog[3:] == [
        (workbook_id, 0, None, None, False) for workbook_id in range(2, 7)
    ]


def test_ingest_parses_cells_as_displayed_values(spark, tables, tmp_path):
    contracts_df = queries.workbook_ingest_job(spark, tables, str(tmp_path))
    assert sorted(
        map(
            tuple,
            contracts_df.select(
                "sheet_row", "player_name", "age", "ppg", "salary_m"
            ).collect(),
        )
    ) == [
        (2, " Álda & Co", 25, 0.125, None),
        (7, "line\rbreak_x000D_", None, None, None),
        (8, "23", None, None, None),
        (9, "TRUE", None, None, None),
        (10, None, None, None, None),
    ]
    problems = (
        get_latest_release(spark, str(tmp_path))
        .read("problems")
        .orderBy("workbook_id")
        .collect()
    )
    assert [row.problem for row in problems] == ["missing_sheet"] + ["unreadable"] * 5
    assert problems[0].detail == ledgers.FINANCIALS


@pytest.mark.parametrize("subfolder", ["", "2026/spring"])
def test_ingest_loads_or_reports_every_file_in_directory(spark, tmp_path, subfolder):
    input_dir = tmp_path / "books" / subfolder
    output_path = str(tmp_path / "out")
    input_dir.mkdir(parents=True)
    files = {
        "North League.xlsx": SAMPLE_WORKBOOK,
        "North Shore+5%.XLSX": SAMPLE_WORKBOOK,
        "empty é.xlsx": b"",
        "notes.txt": b"no workbook",
    }
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    queries.workbook_ingest_job(
        spark, {"league_workbooks": tmp_path / "books"}, output_path
    )

    release = get_latest_release(spark, output_path)
    teams = release.read("Teams").orderBy("league").collect()
    leagues = ("North League", "North Shore+5%")
    assert [tuple(row[1:]) for row in teams] == [
        (2, league, None, "Alda", None, 900) for league in leagues
    ]
    assert teams[0].workbook_id != teams[1].workbook_id
    unreadable_df = release.read("problems").filter("problem = 'unreadable'")
    assert sorted(row.file_name for row in unreadable_df.collect()) == [
        "empty é.xlsx",
        "notes.txt",
    ]


def test_configured_pattern_extracts_league_from_file_name(spark, tmp_path, configure):
    configure({LEAGUE_PATTERN_SETTING: "(.*) ledger"})
    for name in ("North Shore ledger 2026.xlsx", "South.xlsx"):
        (tmp_path / name).write_bytes(SAMPLE_WORKBOOK)
    teams_df = queries.workbook_teams(spark, {"league_workbooks": tmp_path})
    assert sorted(row.league for row in teams_df.collect()) == ["North Shore", "South"]


def test_reconciliation_confirms_round_trip_and_detects_drift(spark, awkward_tables):
    matching, drifted = (
        queries.workbook_table_reconciliation(spark, awkward_tables)
        .orderBy("workbook_id")
        .take(2)
    )
    assert matching.same_data and matching.sheet_rows == matching.table_rows > 50
    assert (drifted.only_in_sheet, drifted.only_in_table, drifted.same_data) == (
        2,
        3,
        False,
    )


def test_sample_workbooks_mostly_match_exported_table(spark, sample_tables):
    workbooks = (
        queries.workbook_table_reconciliation(spark, sample_tables)
        .filter("sheet_rows > 0")
        .collect()
    )
    assert any(workbook.same_data for workbook in workbooks)
    assert all(
        workbook.only_in_sheet < workbook.sheet_rows / 4 for workbook in workbooks
    )


@pytest.mark.parametrize("source", ["sample_tables", "awkward_tables", "empty_tables"])
def test_reconciliation_matches_python_reference(spark, request, source):
    tables = request.getfixturevalue(source)
    sheet_rows = to_records(queries.workbook_ingest_job(spark, tables))
    contracts = to_records(load_table(spark, tables, "player_contracts"))

    def round_if_float(value):
        return round(value, 6) if isinstance(value, float) else value

    def count_rows(rows, key, key_value):
        columns = ledgers.SHEET_SCHEMAS[ledgers.CONTRACTS].names
        return Counter(
            tuple(round_if_float(row[name]) for name in columns)
            for row in rows
            if row[key] == key_value
        )

    expected = to_records(
        load_table(spark, tables, "league_workbooks").select("workbook_id", "league")
    )
    for workbook in expected:
        sheet_counts = count_rows(sheet_rows, "workbook_id", workbook["workbook_id"])
        table_counts = count_rows(contracts, "league", workbook["league"])
        workbook.update(
            sheet_rows=sheet_counts.total(), table_rows=table_counts.total()
        )
        workbook.update(
            only_in_sheet=(sheet_counts - table_counts).total(),
            only_in_table=(table_counts - sheet_counts).total(),
        )
        workbook.update(same_data=sheet_counts == table_counts)
    assert_same_rows(queries.workbook_table_reconciliation(spark, tables), expected)
