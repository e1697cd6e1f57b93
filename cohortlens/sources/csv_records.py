"""Parallel detection of record boundaries in large multiline CSV files.

A task that starts mid-file cannot tell whether it is inside a quoted field, so Spark reads each multiline file in a
single task. However, there are only two quote states, and each line defines a transition between them:

* a line without quotes preserves the state, and a line with an odd number of quotes usually toggles it;
* a line with a complete quoted field, or a literal quote as in 6'2", ends in the same state from either start state.

These transitions compose. Layout detection reduces each split to one transition, and a prefix scan over a file's splits
gives each split's start state. Tasks then join their own lines into records. Only cross-split records are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cohortlens.execution import checkpoint
from cohortlens.operators.rollup import summarise

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quoting can only begin at the start of a field. Anything between the closing quote and the next comma is plain text.
_QUOTED = '"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'

FRAGMENT_SCHEMA = "split bigint, line bigint, starts boolean, ends boolean, text binary"


class CsvLayout(NamedTuple):
    """Layout metadata collected in a single pass over CSV files.

    ``splits`` has one row per input ``split``, with its ``origin``, whether it ``starts_inside`` a quoted field, and
    whether its file uses ``crlf`` line endings. ``has_bare_returns`` is true if any file uses CR-only line endings,
    which only Spark's whole-file reader handles correctly.
    """

    lines: DataFrame
    splits: DataFrame
    spans_lines: bool
    is_split: bool
    has_bare_returns: bool


def _read_lines_with_quote_state(
    spark: SparkSession, path: str | list[str]
) -> DataFrame:
    """Read lines and flag whether each ends inside quotes if it starts outside (``opens``) or inside (``stays``)."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "struct(_metadata.file_path, _metadata.file_block_start, _metadata.file_name) AS origin",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "value",
        f"""contains(value, '"') AND value RLIKE r'{_ENDS_INSIDE_QUOTES}' AS opens""",
        f"""NOT contains(value, '"') OR '"' || value RLIKE r'{_ENDS_INSIDE_QUOTES}' AS stays""",
    )


def detect_layout(spark: SparkSession, path: str | list[str]) -> CsvLayout:
    """Detect the CSV layout in a single JVM-only scan. Only one summary row per split is shuffled."""
    lines_df = _read_lines_with_quote_state(spark, path)
    indexed_df = lines_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS line",
        r"instr(value, '\r') AS first_return",
    )
    aggregations = {
        "settled_at": "max(IF(opens = stays, line, NULL))",
        "settled_inside": "max_by(opens, IF(opens = stays, line, NULL))",
        "swapped_at": "collect_list(IF(opens AND NOT stays, line, NULL))",
        "spans_lines": """any(opens OR (contains(value, '"') AND first_return BETWEEN 1 AND length(value) - 1))""",
        "crlf": r"min_by(endswith(value, '\r'), line)",
        "bare_returns": "min_by(first_return BETWEEN 1 AND length(value) - 1, line)",
    }
    toggle_count_expr = "size(filter(swapped_at, line -> line > coalesce(settled_at, -1))) + int(settled_inside IS TRUE)"
    file_window = "PARTITION BY origin.file_path ORDER BY origin.file_block_start"
    # A split that resets the quote state starts a new segment, within which the toggle count's parity gives the state.
    segment_window = (
        "PARTITION BY origin.file_path, stretch ORDER BY origin.file_block_start"
    )
    splits_df = checkpoint(
        summarise(indexed_df, ["split", "origin"], aggregations)
        .selectExpr("* EXCEPT (swapped_at)", f"{toggle_count_expr} AS swaps")
        .selectExpr("*", f"count(settled_at) OVER ({file_window}) AS stretch")
        .selectExpr("*", f"sum(swaps) OVER ({segment_window}) % 2 = 1 AS ends_inside")
        .selectExpr(
            *("split", "origin", "spans_lines"),
            f"lag(ends_inside, 1, false) OVER ({file_window}) AS starts_inside",
            f"first(crlf) OVER ({file_window}) AS crlf",
            "bare_returns AND origin.file_block_start = 0 AS bare_returns",
        )
    )
    layout_flags = splits_df.selectExpr(
        "any(spans_lines)", "any(origin.file_block_start > 0)", "any(bare_returns)"
    ).first()
    return CsvLayout(lines_df, splits_df, *map(bool, layout_flags))


def ends_inside(
    opens: np.ndarray, stays: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return whether each consecutive line ends inside quotes, based on the last state reset and subsequent toggles."""
    opens = np.append(starts_inside, opens)
    stays = np.append(starts_inside, stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    toggle_counts = np.cumsum(opens & ~stays)
    return (opens[last_reset] ^ ((toggle_counts - toggle_counts[last_reset]) % 2 == 1))[
        1:
    ]


def _rebatch_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each contains rows from a single split."""
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )


def _build_fragment_batch(
    split_id: int,
    first_line: int,
    lines: pa.Array,
    end_offsets: np.ndarray,
    is_continuation: bool,
    ends: bool,
) -> pa.RecordBatch:
    """Join ``lines`` into one fragment per end offset. ``is_continuation`` means the first began in an earlier split."""
    offsets = np.append(0, end_offsets)
    starts = np.ones(len(end_offsets), bool)
    starts[0] = not is_continuation
    text = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
    )
    columns = [
        np.full(len(end_offsets), split_id),
        first_line + offsets[:-1],
        starts,
        np.full(len(end_offsets), ends),
        text,
    ]
    return pa.record_batch(columns, ["split", "line", "starts", "ends", "text"])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_split = groupby(
        _rebatch_by_split(batches),
        lambda batch: (batch["split"][0].as_py(), batch["starts_inside"][0].as_py()),
    )
    for (split_id, starts_inside), split_batches in by_split:
        buffer = []
        lines_emitted = 0
        in_quotes = starts_inside
        for batch in split_batches:
            quote_states = ends_inside(
                *(
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("opens", "stays")
                ),
                in_quotes,
            )
            end_offsets = sum(map(len, buffer)) + np.flatnonzero(~quote_states) + 1
            in_quotes = quote_states[-1]
            buffer.append(batch["value"])
            if len(end_offsets):
                lines = pa.concat_arrays(buffer)
                yield _build_fragment_batch(
                    split_id,
                    lines_emitted,
                    lines,
                    end_offsets,
                    starts_inside and not lines_emitted,
                    ends=True,
                )
                buffer = [lines[end_offsets[-1] :]]
                lines_emitted = lines_emitted + end_offsets[-1]
        if len(remainder := pa.concat_arrays(buffer)):
            yield _build_fragment_batch(
                split_id,
                lines_emitted,
                remainder,
                np.array([len(remainder)]),
                starts_inside and not lines_emitted,
                ends=False,
            )


def pieces(layout: CsvLayout) -> DataFrame:
    """Join each split's lines into record fragments, with their ``origin``, first ``line`` in the split and ``crlf``.

    A fragment with both ``starts`` and ``ends`` set is a complete record. Each split has at most two partial fragments.
    Broadcasts hold one row per split, like the scan's own metadata. Splits must match those from layout detection.
    """
    start_states_df = broadcast(layout.splits.select("split", "starts_inside"))
    start_state_expr = "coalesce(starts_inside, raise_error('The files have changed since they were surveyed.')) AS starts_inside"
    lines_df = layout.lines.join(start_states_df, "split", "left")
    lines_df = lines_df.selectExpr(
        "split", start_state_expr, "opens", "stays", "binary(value) AS value"
    )
    origins_df = broadcast(layout.splits.select("split", "origin", "crlf"))
    return (
        lines_df.mapInArrow(_join_lines, FRAGMENT_SCHEMA)
        .join(origins_df, "split")
        .drop("split")
    )


def merge_cross_split_records(fragments_df: DataFrame) -> DataFrame:
    """Merge partial fragments from :func:`pieces` into records, each with its first fragment's origin and line."""
    file_window = "PARTITION BY origin.file_path ORDER BY origin.file_block_start, line"
    numbered_df = fragments_df.selectExpr(
        "*",
        "origin.file_path AS file",
        f"count_if(starts) OVER ({file_window}) AS record",
    )
    sorted_fragments_expr = "sort_array(collect_list(struct(origin, line, text, crlf)))"
    grouped_df = summarise(
        numbered_df, ["file", "record"], {"parts": sorted_fragments_expr}
    )
    text_expr = (
        r"binary(array_join(transform(parts, part -> string(part.text)), '\n')) AS text"
    )
    return grouped_df.selectExpr(
        *(f"parts[0].{name} AS {name}" for name in ("origin", "line", "crlf")),
        text_expr,
    )
