"""Test helpers for building input tables and comparing results."""

import hashlib
import importlib
import io
import math
import re
import zipfile
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.sources.schemas import SCHEMAS


def get_reference_sql(entry_point):
    """Return an entry point's DuckDB reference query, or None if it has no SQL equivalent."""
    sql_module = importlib.import_module(
        entry_point.__module__.replace(".queries", ".sql")
    )
    return getattr(sql_module, entry_point.__name__.upper(), None)


def write_tables(data_dir, **tables):
    """Write every input table as Parquet from lists of dicts. Omitted tables are empty; omitted columns are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def add_row_ids(rows, id_col="row_id"):
    return [{id_col: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def table(columns, *rows, **common_fields):
    return [
        {**dict(zip(columns.split(), row, strict=True)), **common_fields}
        for row in rows
    ]


def collect_sorted(df, *sort_cols):
    return [tuple(row) for row in df.orderBy(*sort_cols).collect()]


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def to_records(table):
    """Convert a Spark, Arrow or pandas table to a list of dicts."""
    if isinstance(table, list):
        return table
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else pa.table(table)
    return arrow_table.to_pylist(maps_as_pydicts="strict")


def column(df, name, order_by):
    return [row[name] for row in df.orderBy(order_by).collect()]


def collect_as_map(df, key, value):
    return {row[key]: row[value] for row in df.collect()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_broadcast_columns(df):
    """Return the names of the columns broadcast in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"BroadcastExchange\nInput (.*)", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def held_out(key, seed):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10000 < 2000


def fit_least_squares(features, target):
    """Fit ordinary least squares and return the intercept followed by the feature coefficients."""
    return np.linalg.lstsq(np.column_stack([np.ones(len(target)), features]), target)[0]


def compute_regression_metrics(actual, predicted):
    mse = float(np.mean((actual - predicted) ** 2))
    return {
        "mae": np.mean(np.abs(actual - predicted)),
        "rmse": mse**0.5,
        "r2": 1 - mse / float(np.var(actual)),
    }


def _hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _hashable(item)) for key, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_hashable, value))
    return value.timestamp().hex() if isinstance(value, datetime) else value


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two tables have the same rows in any order. Floats match within ``tolerance``, others exactly."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_cols = [
        name
        for name in actual[0]
        if any(isinstance(row[name], float) for row in actual)
    ]

    def group_by_exact_values(rows):
        groups = {}
        for row in rows:
            group_key = _hashable(
                {
                    name: value is None if name in float_cols else value
                    for name, value in row.items()
                }
            )
            groups.setdefault(group_key, []).append(
                [row[name] or 0.0 for name in float_cols]
            )
        return groups

    actual_groups = group_by_exact_values(actual)
    expected_groups = group_by_exact_values(expected)
    sizes = [
        Counter({key: len(rows) for key, rows in groups.items()})
        for groups in (actual_groups, expected_groups)
    ]
    assert (
        not sizes[0] - sizes[1]
    ), f"got {list(sizes[0] - sizes[1])[:2]}, wanted {list(sizes[1] - sizes[0])[:2]}"
    for key, rows in actual_groups.items():
        for actual_row, expected_row in zip(sorted(rows), sorted(expected_groups[key])):
            for name, a, b in zip(float_cols, actual_row, expected_row):
                assert math.isclose(
                    a, b, rel_tol=tolerance, abs_tol=tolerance
                ), f"{name}: {a} != {b} at {key}"


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(sheets, shared_strings=""):
    """Build an XLSX file as bytes. Each sheet is a list of rows of cell values, or the raw XML of its rows."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number, values):
        cells = "".join(
            render_cell(f"{chr(ord('A') + index)}{row_number}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    sheets_xml = ""
    rels_xml = f'<Relationship Id="text" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            sheet_path = f"worksheets/sheet{len(sheets) - index}.xml"
            sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="tab{index}"/>'
            rels_xml += f'<Relationship Id="tab{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{sheet_path}"/>'
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(*entry) for entry in enumerate(rows, start=1))
            )
            archive.writestr(
                f"xl/{sheet_path}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
        workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        )
    return buffer.getvalue()
