"""Read, validate and reconcile the financial workbooks submitted by leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, collect_set, explode, when

from cohortlens.functions.literals import nested_literal
from cohortlens.operators.profiling import reconcile_copies
from cohortlens.operators.reshape import union_tagged
from cohortlens.sources.schemas import INT, SCHEMAS, TEXT, build_schema
from cohortlens.sources.workbooks import WorkbookReader

TEAMS = "Teams"
FINANCIALS = "Team_Season_Financials"
CONTRACTS = "Player_Contracts"

# Two of the sheets share an exported table's schema, without its leading row_id and league columns.
SHEET_SCHEMAS = {
    TEAMS: build_schema(("team_name city market_size", TEXT), ("arena_capacity", INT)),
    FINANCIALS: SCHEMAS["team_seasons"][2:],
    CONTRACTS: SCHEMAS["player_contracts"][2:],
}

_WORKBOOK_COLUMNS = ("workbook_id", "league", "file_name")


def create_reader(*sheets: str) -> WorkbookReader:
    """Create a reader for the named sheets. It catalogues every sheet even if none are given."""
    return WorkbookReader(
        {name: SHEET_SCHEMAS[name] for name in sheets}, keep=_WORKBOOK_COLUMNS
    )


def build_sheet_table(
    reader: WorkbookReader, decoded: DataFrame, sheet: str
) -> DataFrame:
    """Combine one sheet from all workbooks into a typed table with lineage columns."""
    return reader.sheet(decoded, sheet).select(
        "workbook_id", "sheet_row", "league", *SHEET_SCHEMAS[sheet].names
    )


def read_sheet(
    workbooks: DataFrame, sheet: str, check_others: bool = False
) -> DataFrame:
    """Decode the workbooks and load one sheet with :func:`build_sheet_table`.

    With ``check_others``, corruption in any sheet invalidates the whole file.
    """
    reader = create_reader(sheet)
    return build_sheet_table(
        reader, reader.decode(workbooks, all_sheets=check_others), sheet
    )


def problems(catalog: DataFrame) -> DataFrame:
    """Return one row per 'unreadable' workbook and per 'missing_sheet' in a readable one, with a ``detail`` column."""
    expected = when(col("sheet_name").isin(*SHEET_SCHEMAS), col("sheet_name"))
    missing = explode(
        array_except(nested_literal(list(SHEET_SCHEMAS), "array<string>"), "found")
    ).alias("detail")
    found = (
        catalog.filter("problem IS NULL")
        .groupBy(*_WORKBOOK_COLUMNS)
        .agg(collect_set(expected).alias("found"))
    )
    return union_tagged(
        {
            "unreadable": catalog.filter("problem IS NOT NULL").selectExpr(
                *_WORKBOOK_COLUMNS, "problem AS detail"
            ),
            "missing_sheet": found.select(*_WORKBOOK_COLUMNS, missing),
        },
        "problem",
    )


def reconcile_contracts(
    workbooks: DataFrame, sheet_rows: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Reconcile each workbook's contract sheet against its league's rows in the contract table."""
    manifest = workbooks.select("workbook_id", "league")
    diff = reconcile_copies(
        manifest,
        sheet_rows,
        contracts,
        "workbook_id",
        "league",
        SHEET_SCHEMAS[CONTRACTS].names,
    )
    return diff.withColumnsRenamed(
        {
            "copy_rows": "sheet_rows",
            "master_rows": "table_rows",
            "only_in_copy": "only_in_sheet",
            "only_in_master": "only_in_table",
        }
    )
