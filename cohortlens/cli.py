"""The command line: list the jobs and reports, or run one."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from cohortlens.catalog import EntryPoint, discover_entry_points, writes_own_output
from cohortlens.session import build_session, create_local_session
from cohortlens.sources.release import FILE_FORMATS, publish
from cohortlens.sources.schemas import SCHEMALESS_TABLES, SCHEMAS
from cohortlens.sources.tables import input_problems


def _table_path(tables: Collection[str], text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in tables or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME one of {', '.join(tables)}"
        )
    return name, path


def _parse_parameters(
    entry_point: EntryPoint, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE pairs into keyword arguments, keeping string parameters as is and decoding others as JSON.

    If a parameter accepts either a string or a mapping, its value is decoded when it starts with ``{"``.
    """
    signature_params = inspect.signature(entry_point).parameters
    kwargs = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in signature_params:
            raise ValueError(f"{entry_point.__name__} has no parameter {name}")
        annotation = signature_params[name].annotation
        is_mapping = "Mapping" in annotation and text.startswith('{"')
        kwargs[name] = (
            text
            if "str" in annotation.split(" | ") and not is_mapping
            else json.loads(text)
        )
    return kwargs


def _build_parser(program: str, tables: Collection[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job and report")

    run = subparsers.add_parser("run", help="run one job or report")
    run.add_argument("name", help="as shown by 'list'")
    inputs = run.add_mutually_exclusive_group(required=True)
    inputs.add_argument(
        "--input", help="a folder that holds the input tables under their names"
    )
    parse_table = partial(_table_path, tables)
    inputs.add_argument(
        "--table",
        type=parse_table,
        action="append",
        metavar="NAME=PATH",
        help="one table's own path",
    )
    run.add_argument(
        "--output",
        help="the folder to publish to; without it, the result is only shown",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as text or JSON",
    )
    run.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="the file format of a single report",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    run.add_argument(
        "--cores",
        type=int,
        help="run on this machine with so many cores, instead of under spark-submit",
    )
    return parser


def _run(
    entry_point: EntryPoint, parameters: dict[str, object], options: argparse.Namespace
) -> None:
    spark = create_local_session(options.cores) if options.cores else build_session()
    source = options.input or dict(options.table)
    explicit_tables = [name for name, _ in options.table or () if name in SCHEMAS]
    if (problems_df := input_problems(spark, source, *explicit_tables)) is not None:
        for problem in problems_df.orderBy(
            "table_name", "problem", "column_name"
        ).collect():
            print(
                "Warning:",
                *(value for value in problem if value is not None),
                file=sys.stderr,
            )
    if writes_own_output(entry_point):
        result_df = entry_point(spark, source, output=options.output, **parameters)
    else:
        result_df = entry_point(spark, source, **parameters)
        if options.output:
            with publish(spark, options.output, options.format) as release:
                result_df = release.store(options.name, result_df)
    if options.show:
        result_df.show(options.show)


def main(
    argv: Sequence[str] | None = None,
    known: Mapping[str, EntryPoint] | None = None,
    tables: Collection[str] = (*SCHEMAS, *SCHEMALESS_TABLES),
    program: str = "cohortlens",
) -> None:
    """Run the CLI, exiting with status 2 on invalid arguments or a missing input.

    Another ``program`` can reuse the commands by passing its own entry points (``known``) and input ``tables``.
    """
    parser = _build_parser(program, tables)
    options = parser.parse_args(argv)
    known = known or discover_entry_points()
    if options.command == "list":
        for name, entry_point in known.items():
            print(f"{name:31} {inspect.getdoc(entry_point).splitlines()[0]}")
        return
    if options.name not in known:
        parser.error(
            f"there is no job or report named {options.name}; see '{program} list'"
        )
    try:
        parameters = _parse_parameters(known[options.name], options.set)
    except ValueError as error:
        parser.error(f"--set: {error}")
    try:
        _run(known[options.name], parameters, options)
    except FileNotFoundError as error:
        parser.error(str(error))
