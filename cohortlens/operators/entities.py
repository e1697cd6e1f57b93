"""Aggregate events to one row per entity in two stages, so that the events are hash-aggregated and never sorted.

Spark uses hash aggregation only if every aggregation buffer has a fixed size. A single string measure, such as the
first name seen for a player, forces a sort of all events. Such columns rarely change, so the first stage groups by
them along with the entity key and keeps only fixed-size state: partial sums, counts and each group's earliest position.
That leaves about one row per entity, from which the second stage picks first values and merges the partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from cohortlens.functions.aggregates import Aggregates, first_non_null
from cohortlens.functions.literals import quoted
from cohortlens.operators.rollup import Measures, summarise


class Rollup(Aggregates):
    """Aggregates ``events`` by non-null ``key``, with first values determined by the unique ``order_by`` column.

    The methods return SQL measures for :meth:`table` and register the partial aggregates they need, which are shared
    between measures. ``steady`` lists columns that rarely change within an entity. A string column must be listed to
    take its first value. Steady columns are always read, so list only those needed; Spark prunes any other column
    that the selected output does not use. Without steady columns, the aggregation has a single stage.
    """

    def __init__(
        self, events: DataFrame, key: str, order_by: str, steady: Sequence[str] = ()
    ):
        self._events = events.filter(f"{quoted(key)} IS NOT NULL")
        self._key = key
        self._order_by = order_by
        self._steady = list(dict.fromkeys(steady))
        self._states: dict[str, str] = {}
        self._counted: dict[str, str] = {}

    def _state(self, aggregate: str) -> str:
        """Register ``aggregate`` as a first-stage partial aggregate and return its column name."""
        return self._states.setdefault(aggregate, f"_state_{len(self._states)}")

    def sum(self, value: str) -> str:
        return (
            f"sum({self._state(super().sum(value))})"
            if self._steady
            else super().sum(value)
        )

    def count(self, value: str) -> str:
        return (
            f"sum({self._state(super().count(value))})"
            if self._steady
            else super().count(value)
        )

    def first(self, column: str) -> str:
        """Return a measure for the column's first non-null value."""
        order_col = quoted(self._order_by)
        if column in self._steady:
            return first_non_null(column, self._state(f"min({order_col})"))
        if not isinstance(
            self._events.schema[column].dataType,
            (NumericType, BooleanType, DatetimeType),
        ):
            raise ValueError(
                f"The first {column} would sort every event. Name it as a steady column."
            )
        first_sql = first_non_null(column, self._order_by)
        if not self._steady:
            return first_sql
        return first_non_null(
            self._state(first_sql),
            self._state(f"min(IF({quoted(column)} IS NULL, NULL, {order_col}))"),
        )

    def firsts(self, columns: Iterable[str]) -> dict[str, str]:
        """Return measures for each column's first non-null value."""
        return {name: self.first(name) for name in columns}

    def count_distinct(self, column: str) -> str:
        """Return a measure for the column's number of distinct non-null values.

        Combining a distinct count with other measures makes Spark shuffle them all once per distinct value. Non-steady
        columns are therefore counted in a separate column-pruned scan and joined back on the shared partitioning.
        """
        if column in self._steady:
            return f"count(DISTINCT {quoted(column)})"
        return self._counted.setdefault(column, f"_distinct_{len(self._counted)}")

    def table(self, measures: Measures) -> DataFrame:
        """Compute ``measures`` with one row per entity. A :meth:`count_distinct` must be a standalone measure."""
        df = self._events
        if self._steady:
            partial_aggs = {name: aggregate for aggregate, name in self._states.items()}
            df = summarise(
                df, [self._key, *self._steady], partial_aggs or {"_rows": "count(*)"}
            )
        final_aggs = {
            name: sql
            for name, sql in measures.items()
            if sql not in self._counted.values()
        }
        entities_df = summarise(df, [self._key], final_aggs or {"_rows": "count(*)"})
        if distinct_aggs := {
            name: f"count(DISTINCT {quoted(column)})"
            for column, name in self._counted.items()
        }:
            entities_df = entities_df.join(
                summarise(self._events, [self._key], distinct_aggs), self._key, "left"
            )
        columns = (
            quoted(name) if name in final_aggs else f"{sql} AS {quoted(name)}"
            for name, sql in measures.items()
        )
        return entities_df.selectExpr(quoted(self._key), *columns)


# Builds a reusable set of measures for any rollup.
MeasureSet = Callable[[Rollup], Measures]
