"""Count-based streaming deduplication that distinguishes new keys from duplicates.

On a stream, ``dropDuplicates`` shuffles all duplicates of a key to one task, whereas a count is partially aggregated
before the shuffle. A key is new in a batch if and only if its running count equals its row count in that batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import summarise

BALANCE_COLUMN = "_balance"

# Aggregate expression, evaluated per key over one batch of :func:`with_running_counts` output.
IS_NEW = f"sum({BALANCE_COLUMN}) = 0"


def with_running_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stream's rows plus one running-count row for each key in a batch. Requires update output mode."""
    return union_all(
        [
            stream.selectExpr("*", f"-1L AS {BALANCE_COLUMN}"),
            summarise(stream, keys, {BALANCE_COLUMN: "count(*)"}),
        ]
    )
