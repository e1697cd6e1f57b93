"""Read cell values from XLSX workbooks in parallel.

Spark has no XLSX source, so executors unzip each file and emit its rows. Selecting columns by header and casting
them is left to Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortlens.execution import ensure_parallelism
from cohortlens.functions.literals import quoted
from cohortlens.operators.reshape import nullify_non_finite

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Cell = str | float

_ROWS_PER_BATCH = 10_000

_DECODED_ARROW_SCHEMA = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "data_rows": pa.int64(),
        "problem": pa.string(),
        "sheet_row": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.float64()),
    }
)
_DECODED_DDL = """sheet_no int, sheet_name string, data_rows bigint, problem string,
    sheet_row int, texts array<string>, numbers array<double>"""

# Exceptions raised by the ZIP, XML and number parsers for corrupt, encrypted or non-XLSX files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_rich_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic annotations."""
    text_elements = (part for part in item if _local_name(part) != "rPh")
    parts = (
        part.text if _local_name(part) == "t" else part.findtext("{*}t")
        for part in text_elements
    )
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(filter(None, parts))
    )


def _parse_cell_value(cell: Element, shared_strings: Sequence[str]) -> Cell | None:
    cell_type = cell.get("t", "n")
    for child in cell:
        if _local_name(child) == "is":
            return _parse_rich_text(child)
        if _local_name(child) == "v" and child.text is not None:
            if cell_type == "n":
                return float(child.text)
            if cell_type == "b":
                return "TRUE" if child.text == "1" else "FALSE"
            return shared_strings[int(child.text)] if cell_type == "s" else child.text
    return None


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_non_blank_rows(
    sheet: io.IOBase, shared_strings: Sequence[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each non-blank row's number and values by column. A row or cell with no address takes the next position."""
    row_number = 0
    for _, row in ElementTree.iterparse(sheet):
        if _local_name(row) == "row":
            row_number = int(row.get("r", row_number + 1))
            values, column = {}, 0
            for cell in row:
                column = _parse_column_number(cell.get("r", "")) or column + 1
                if (value := _parse_cell_value(cell, shared_strings)) is not None:
                    values[column] = value
            row.clear()
            if values:
                yield row_number, values


def _read_sheet_parts(
    archive: zipfile.ZipFile,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return each sheet's name and archive path in tab order, and the workbook's shared strings."""
    parts, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        parts[rel.get("Id")] = part = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared_strings = [
                _parse_rich_text(item)
                for item in ElementTree.fromstring(archive.read(part)).iterfind("{*}si")
            ]
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    sheet_attrs = [
        {name.rpartition("}")[2]: value for name, value in sheet.items()}
        for sheet in sheets
    ]
    if not sheet_attrs:
        raise ValueError("The workbook has no sheets.")
    return [
        (attrs["name"], parts[attrs["id"]]) for attrs in sheet_attrs
    ], shared_strings


def _decode_workbook(
    content: bytes | None,
    text_columns: Sequence[str],
    numeric_columns: Sequence[str],
    selected_sheets: set[str],
    all_sheets: bool,
) -> Iterator[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content or b""))
    sheet_parts, shared_strings = _read_sheet_parts(archive)
    for sheet_no, (name, part) in enumerate(sheet_parts, start=1):
        if not all_sheets and name not in selected_sheets:
            continue
        sheet, columns, data_rows = {"sheet_no": sheet_no, "sheet_name": name}, {}, 0
        for row_number, values in _iter_non_blank_rows(
            archive.open(part), shared_strings
        ):
            if row_number == 1:
                columns = {
                    header: column for column, header in reversed(values.items())
                }
                continue
            data_rows += 1
            if name in selected_sheets:
                text_values = (
                    values.get(columns.get(header)) for header in text_columns
                )
                numeric_values = (
                    values.get(columns.get(header)) for header in numeric_columns
                )
                yield {
                    **sheet,
                    "sheet_row": row_number,
                    "texts": [
                        f"{value:.15g}" if isinstance(value, float) else value
                        for value in text_values
                    ],
                    "numbers": [
                        value if isinstance(value, float) else None
                        for value in numeric_values
                    ],
                }
        yield {**sheet, "data_rows": data_rows}


class WorkbookReader:
    """Decodes the binary ``content`` column of a table of workbooks, using the given sheet names and schemas.

    ``keep`` lists the input columns to pass through to every result.
    """

    def __init__(self, sheets: dict[str, StructType], keep: Sequence[str]):
        self._sheets = sheets
        self._keep = list(keep)
        fields = [field for schema in sheets.values() for field in schema]
        self._texts = sorted(
            {field.name for field in fields if field.dataType == StringType()}
        )
        self._numbers = sorted(
            {field.name for field in fields if field.dataType != StringType()}
        )

    def decode(self, workbooks: DataFrame, all_sheets: bool = True) -> DataFrame:
        """Decode workbooks for :meth:`catalog` and :meth:`sheet`. Materialise the result to parse each file only once.

        A corrupt file yields no data rows, so rows are buffered as compact Arrow batches until the file is fully read.
        If ``all_sheets`` is False, only the configured sheets are opened, listed and validated.
        """
        keep = self._keep
        decode_args = (self._texts, self._numbers, set(self._sheets), all_sheets)

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(batch.num_rows):
                    try:
                        chunks = batched(
                            _decode_workbook(
                                batch["content"][index].as_py(), *decode_args
                            ),
                            _ROWS_PER_BATCH,
                        )
                        output_batches = [
                            pa.RecordBatch.from_pylist(chunk, _DECODED_ARROW_SCHEMA)
                            for chunk in chunks
                        ]
                    except _CORRUPT_FILE_ERRORS as error:
                        error_row = {
                            "sheet_no": 0,
                            "problem": f"{type(error).__name__}: {error}",
                        }
                        output_batches = [
                            pa.RecordBatch.from_pylist(
                                [error_row], _DECODED_ARROW_SCHEMA
                            )
                        ]
                    for decoded in output_batches:
                        passthrough = [
                            pa.repeat(batch[name][index], len(decoded)) for name in keep
                        ]
                        yield pa.RecordBatch.from_arrays(
                            passthrough + decoded.columns,
                            keep + _DECODED_ARROW_SCHEMA.names,
                        )

        schema = StructType(
            [workbooks.schema[name] for name in keep]
            + StructType.fromDDL(_DECODED_DDL).fields
        )
        return ensure_parallelism(workbooks.select(*keep, "content")).mapInArrow(
            decode_batches, schema
        )

    def catalog(self, decoded: DataFrame) -> DataFrame:
        """Return one row per sheet in tab order. A corrupt file gets one row with ``sheet_no`` 0 and its ``problem``."""
        return decoded.filter("sheet_row IS NULL").select(
            *self._keep, "sheet_no", "sheet_name", "data_rows", "problem"
        )

    def sheet(self, decoded: DataFrame, name: str) -> DataFrame:
        """Return a sheet's non-blank data rows cast to its schema. Values that do not fit their type become null."""
        rows = decoded.filter("sheet_row IS NOT NULL").filter(col("sheet_name") == name)
        column_exprs = (
            f"{self._read(field)} AS {quoted(field.name)}"
            for field in self._sheets[name]
        )
        return nullify_non_finite(
            rows.selectExpr(*self._keep, "sheet_row", *column_exprs)
        )

    def _read(self, field: StructField) -> str:
        if field.dataType == StringType():
            return f"texts[{self._texts.index(field.name)}]"
        number = f"numbers[{self._numbers.index(field.name)}]"
        if field.dataType == DoubleType():
            return number
        return f"IF({number} = rint({number}), try_cast({number} AS {field.dataType.simpleString()}), NULL)"
