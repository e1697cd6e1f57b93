"""Validate constraints that Parquet does not enforce: primary key, not-null, length, precision and foreign key.

Input records contain their table's columns plus ``source_id``, their id in the source system.
A feed holds records for several tables, identified by ``table_name``, and is scanned once for all of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortlens.execution import checkpoint
from cohortlens.functions.literals import name_at, quoted, text_literal
from cohortlens.operators.ranking import number_rows
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import summarise


class Rule(NamedTuple):
    """A named constraint on one column. ``broken`` is a SQL predicate that is true when it is violated."""

    column: str
    name: str
    broken: str


@dataclass(frozen=True)
class Field:
    """A non-nullable column with its storage type and an optional size limit or referenced parent table."""

    name: str
    data_type: str
    max_characters: int | None = None
    max_whole_digits: int | None = None
    parent: str | None = None

    @classmethod
    def text(cls, name: str, max_length: int) -> Field:
        return cls(name, "string", max_characters=max_length)

    @classmethod
    def integer(cls, name: str) -> Field:
        return cls(name, "int")

    @classmethod
    def decimal(cls, name: str, precision: int, scale: int = 2) -> Field:
        return cls(
            name, f"decimal({precision},{scale})", max_whole_digits=precision - scale
        )

    @classmethod
    def foreign_key(cls, name: str, parent: str) -> Field:
        return cls(name, "bigint", parent=parent)

    def rules(self) -> list[Rule]:
        column = quoted(self.name)
        rules = [Rule(self.name, "not_null", f"{column} IS NULL")]
        if self.max_characters is not None:
            rules.append(
                Rule(self.name, "length", f"length({column}) > {self.max_characters}")
            )
        if self.max_whole_digits is not None:
            rules.append(
                Rule(
                    self.name,
                    "precision",
                    f"abs({column}) >= {10**self.max_whole_digits}",
                )
            )
        return rules


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its surrogate key column, its fields, and SQL for its stored computed columns."""

    name: str
    key: str
    fields: Sequence[Field]
    computed: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [column for column in self.fields if column.parent]

    def stored_expressions(self) -> list[str]:
        """Return SQL expressions for the base and computed columns."""
        return [
            *self.columns,
            *(f"{sql} AS {name}" for name, sql in self.computed.items()),
        ]

    def rules(self) -> list[Rule]:
        return [rule for column in self.fields for rule in column.rules()]


class Feed(NamedTuple):
    """Records tagged with ``table_name``, and their table specs. Records with no matching spec are ignored."""

    records: DataFrame
    specs: Sequence[TableSpec]


def _table_filter_sql(spec: TableSpec) -> str:
    return f"table_name = {text_literal(spec.name)}"


def check_constraints(feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per distinct violation: ``table_name``, ``source_id``, ``column_name`` and ``rule``.

    A duplicate ``source_id`` violates 'primary_key'. All tables share one shuffle of two numbers per violation or id.
    """
    rule_catalogue: list[tuple[str, Rule]] = []
    results = []
    for records, specs in feeds:
        cases = []
        for spec in specs:
            rules = [Rule("source_id", "primary_key", "true"), *spec.rules()]
            checks = (
                f"IF({rule.broken}, {rule_no}, NULL)"
                for rule_no, rule in enumerate(rules, len(rule_catalogue))
            )
            cases.append(
                f"WHEN {_table_filter_sql(spec)} THEN array({', '.join(checks)})"
            )
            rule_catalogue += [(spec.name, rule) for rule in rules]
        results.append(
            records.selectExpr(
                "source_id", f"explode(CASE {' '.join(cases)} END) AS rule_no"
            )
        )

    counts = summarise(
        union_all(results).filter("rule_no IS NOT NULL"),
        ["source_id", "rule_no"],
        {"n": "count(*)"},
    )
    return (
        counts.withColumns(
            {
                "table_name": name_at(
                    (table for table, _ in rule_catalogue), "rule_no"
                ),
                "column_name": name_at(
                    (rule.column for _, rule in rule_catalogue), "rule_no"
                ),
                "rule": name_at((rule.name for _, rule in rule_catalogue), "rule_no"),
            }
        )
        .filter("rule != 'primary_key' OR n > 1")
        .select("table_name", "source_id", "column_name", "rule")
    )


def check_foreign_keys(feeds: Sequence[Feed]) -> DataFrame:
    """Count distinct orphan records per ``table_name``, ``column_name`` and ``missing_id``."""
    parent_tables = {
        key.parent for feed in feeds for spec in feed.specs for key in spec.foreign_keys
    }
    references, parents = [], []
    for records, specs in feeds:
        fk_exprs = [
            f"{text_literal(key.name)}, {text_literal(key.parent)}, IF({_table_filter_sql(spec)}, {quoted(key.name)}, NULL)"
            for spec in specs
            for key in spec.foreign_keys
        ]
        if fk_exprs:
            stack_sql = f"stack({len(fk_exprs)}, {', '.join(fk_exprs)}) AS (column_name, parent, missing_id)"
            references.append(
                records.selectExpr("table_name", "source_id", stack_sql).filter(
                    "missing_id IS NOT NULL"
                )
            )
        if feed_parent_tables := [
            spec.name for spec in specs if spec.name in parent_tables
        ]:
            parent_records = records.filter(col("table_name").isin(feed_parent_tables))
            parents.append(
                parent_records.selectExpr(
                    "table_name AS parent", "source_id AS missing_id"
                )
            )
    orphans = union_all(references).join(
        checkpoint(union_all(parents)), ["parent", "missing_id"], "left_anti"
    )
    return summarise(
        orphans,
        ["table_name", "column_name", "missing_id"],
        {"orphan_records": "count(DISTINCT source_id)"},
    )


@dataclass(frozen=True)
class ValidationResult:
    """Records validated against a table's constraints and its previously loaded parent tables."""

    spec: TableSpec
    judged: DataFrame

    @classmethod
    def of(
        cls, records: DataFrame, spec: TableSpec, loaded_tables: Mapping[str, DataFrame]
    ) -> ValidationResult:
        """Validate ``records``. ``loaded_tables`` maps each parent table name to its :meth:`accepted` output."""
        rules = spec.rules()
        for key in spec.foreign_keys:
            parent = loaded_tables[key.parent]
            key_lookup = parent.selectExpr(
                f"source_id AS {key.name}", f"{parent.columns[0]} AS _loaded_{key.name}"
            )
            records = records.join(key_lookup, key.name, "left")
            rules.append(
                Rule(
                    key.name,
                    "foreign_key",
                    f"{key.name} IS NOT NULL AND _loaded_{key.name} IS NULL",
                )
            )
        reasons = ", ".join(
            f"IF({rule.broken}, '{rule.column}: {rule.name}', NULL)" for rule in rules
        )
        return cls(
            spec, records.withColumn("reason", expr(f"concat_ws('; ', {reasons})"))
        )

    def accepted(self) -> DataFrame:
        """Return valid records, cast and deduplicated, with 1-based surrogate keys and resolved foreign keys."""
        spec = self.spec
        cast_exprs = (
            f"CAST({'_loaded_' if column.parent else ''}{column.name} AS {column.data_type}) AS {column.name}"
            for column in spec.fields
        )
        valid_records = (
            self.judged.filter("reason = ''")
            .selectExpr("source_id", *cast_exprs)
            .distinct()
        )
        keyed_records = number_rows(valid_records, ["source_id"], name=spec.key)
        return keyed_records.selectExpr(
            spec.key, *spec.stored_expressions(), "source_id"
        )

    def rejected(self) -> DataFrame:
        """Return invalid records as JSON, with all of their violations listed in ``reason``."""
        record_sql = f"to_json(struct({', '.join(self.spec.columns)})) AS record"
        return self.judged.filter("reason != ''").selectExpr(
            "source_id", "reason", record_sql
        )
