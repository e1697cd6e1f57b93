"""Definitions of the mart's five dimension tables, seven fact tables and their staging feeds."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.constraints import Feed, Field, TableSpec
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Source, read_table

_GATE_FK = Field.foreign_key("gate_id", "dim_gate")
_DEPARTMENT_FK = Field.foreign_key("department_id", "dim_department")

# Maps each staging feed to its target tables.
FEEDS = {
    "ops_dimensions": (
        TableSpec(
            "dim_department",
            "department_id",
            [Field.text("department_name", 50), Field.text("department_group", 30)],
        ),
        TableSpec(
            "dim_vendor",
            "vendor_id",
            [
                Field.text("vendor_name", 100),
                Field.text("vendor_category", 50),
                Field.decimal("contract_amount", 12),
            ],
        ),
        TableSpec(
            "dim_gate",
            "gate_id",
            [
                Field.text("gate_name", 20),
                Field.text("zone", 20),
                Field.integer("max_capacity_per_hour"),
            ],
        ),
        TableSpec(
            "dim_ticket_tier",
            "tier_id",
            [Field.text("tier_name", 50), Field.decimal("face_value", 10), _GATE_FK],
        ),
        TableSpec(
            "dim_sponsor",
            "sponsor_id",
            [
                Field.text("sponsor_name", 100),
                Field.text("category", 50),
                Field.text("sponsorship_tier", 30),
            ],
        ),
    ),
    "gate_entries": (
        TableSpec(
            "fact_gate_entries",
            "entry_id",
            [
                _GATE_FK,
                Field.integer("entry_hour"),
                Field.integer("fans_entered"),
                Field.decimal("avg_wait_time_minutes", 5),
            ],
        ),
    ),
    "security_incidents": (
        TableSpec(
            "fact_security_incidents",
            "incident_id",
            [
                _GATE_FK,
                Field.text("incident_type", 30),
                Field.text("severity", 10),
                Field.integer("incident_hour"),
                Field.decimal("response_time_minutes", 5),
            ],
        ),
    ),
    "ops_revenue": (
        TableSpec(
            "fact_ticket_sales",
            "sale_id",
            [
                Field.foreign_key("tier_id", "dim_ticket_tier"),
                Field.integer("quantity_sold"),
                Field.decimal("gross_revenue", 14),
            ],
        ),
        TableSpec(
            "fact_concessions_sales",
            "concessions_id",
            [
                _GATE_FK,
                Field.text("category", 30),
                Field.integer("units_sold"),
                Field.decimal("revenue", 12),
            ],
        ),
        TableSpec(
            "fact_sponsorship_revenue",
            "revenue_id",
            [
                Field.foreign_key("sponsor_id", "dim_sponsor"),
                Field.text("revenue_category", 50),
                Field.decimal("amount", 14),
            ],
        ),
    ),
    "ops_costs": (
        TableSpec(
            "fact_staffing_cost",
            "staffing_id",
            [
                _DEPARTMENT_FK,
                Field.foreign_key("vendor_id", "dim_vendor"),
                Field.integer("workers_scheduled"),
                Field.decimal("hours_per_worker", 5),
                Field.decimal("hourly_rate", 8),
            ],
            computed={
                "total_cost": "workers_scheduled * hours_per_worker * hourly_rate"
            },
        ),
        TableSpec(
            "fact_department_budget",
            "budget_id",
            [
                _DEPARTMENT_FK,
                Field.decimal("budgeted_amount", 14),
                Field.decimal("actual_amount", 14),
            ],
            computed={"variance_amount": "actual_amount - budgeted_amount"},
        ),
    ),
}

TABLES = {spec.name: spec for specs in FEEDS.values() for spec in specs}
FEED_BY_TABLE = {spec.name: feed for feed, specs in FEEDS.items() for spec in specs}


def feed_key(table: str) -> str:
    """Return the record ID column of the source feed for ``table``."""
    return SCHEMAS[FEED_BY_TABLE[table]].names[0]


class Staging(Mapping[str, DataFrame]):
    """A view of the staging feeds as the twelve mart tables, before validation and deduplication.

    A record's ID in its feed serves as both the table's key and its ``source_id``. Feeds are read on first access.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._feeds: dict[str, DataFrame] = {}

    def _open(self, feed: str) -> DataFrame:
        if feed not in self._feeds:
            self._feeds[feed] = read_table(self._spark, self._source, feed)
        return self._feeds[feed]

    def feeds(self) -> list[Feed]:
        """Return the unfiltered feeds, for checks that cover all of a feed's tables."""
        feeds = []
        for feed, specs in FEEDS.items():
            table = "mart_table" if len(specs) > 1 else f"'{specs[0].name}'"
            lineage_exprs = (
                f"{table} AS table_name",
                f"{feed_key(specs[0].name)} AS source_id",
            )
            feeds.append(Feed(self._open(feed).selectExpr("*", *lineage_exprs), specs))
        return feeds

    def __getitem__(self, table: str) -> DataFrame:
        spec = TABLES[table]
        feed = FEED_BY_TABLE[table]
        key = feed_key(table)
        records = self._open(feed)
        if len(FEEDS[feed]) > 1:
            records = records.filter(f"mart_table = '{table}'")
        return records.selectExpr(
            f"{key} AS {spec.key}", *spec.stored_expressions(), f"{key} AS source_id"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)
