"""Event operations reports that run against the loaded mart or directly against the staging feeds.

The facts are skewed towards a few gates, sponsors and departments. Reports that aggregate do so before joining,
so each hot key is reduced to one row before the dimension join. There are no join hints: Spark broadcasts a
dimension only if it is small enough.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from cohortlens.functions.numeric import variance_pct
from cohortlens.operators.ranking import number_rows
from cohortlens.operators.reshape import union_all
from cohortlens.operators.rollup import join_summary, summarise

# Maps each revenue total to its fact table and amount column.
REVENUE_STREAMS = {
    "total_ticket_revenue": ("fact_ticket_sales", "gross_revenue"),
    "total_concessions_revenue": ("fact_concessions_sales", "revenue"),
    "total_sponsorship_revenue": ("fact_sponsorship_revenue", "amount"),
}


@dataclass(frozen=True)
class StarSchema:
    """The twelve mart tables by name. ``has_copies`` indicates that fact tables may contain duplicate records."""

    tables: Mapping[str, DataFrame]
    has_copies: bool = False

    def dimension(self, table: str) -> DataFrame:
        """Return a dimension table without ``source_id``, keyed by the column that the facts reference."""
        return self.tables[table].drop("source_id")

    def fact(self, table: str, *columns: str) -> DataFrame:
        """Return deduplicated fact records with their ``source_id``. Only the given columns are read and shuffled."""
        records = self.tables[table].select("source_id", *columns)
        return records.distinct() if self.has_copies else records


def _cast_money(amount: str) -> str:
    return f"CAST({amount} AS decimal(38,2))"


def _descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    return [desc_nulls_last(measure), *map(asc_nulls_last, tiebreakers)]


def ticket_sales(star: StarSchema) -> DataFrame:
    """Rank ticket sales by descending revenue, with each sale's tier name and face value."""
    output_columns = ["tier_name", "face_value", "quantity_sold", "gross_revenue"]
    sales = star.fact("fact_ticket_sales", "tier_id", "quantity_sold", "gross_revenue")
    joined = sales.join(star.dimension("dim_ticket_tier"), "tier_id").selectExpr(
        "source_id AS record_id", *output_columns
    )
    return number_rows(joined, _descending_order("gross_revenue", "record_id")).select(
        "record_id", "place", *output_columns
    )


def gate_waits(star: StarSchema) -> DataFrame:
    """Rank hourly gate readings by descending wait time, with each gate's name and zone."""
    fact_columns = ["entry_hour", "fans_entered", "avg_wait_time_minutes"]
    output_columns = ["gate_name", "zone", *fact_columns]
    readings = star.fact("fact_gate_entries", "gate_id", *fact_columns)
    joined = readings.join(star.dimension("dim_gate"), "gate_id").selectExpr(
        "source_id AS entry_id", *output_columns
    )
    return number_rows(
        joined, _descending_order("avg_wait_time_minutes", "entry_id")
    ).select("entry_id", "place", *output_columns)


def staffing_costs(star: StarSchema) -> DataFrame:
    """Return each staffing cost with its department, vendor and department total.

    The total is aggregated and joined back, because a window would put a large department into a single task.
    """
    costs = star.fact("fact_staffing_cost", "department_id", "vendor_id", "total_cost")
    costs_with_vendor = costs.join(star.dimension("dim_vendor"), "vendor_id")
    totals = summarise(
        costs_with_vendor,
        ["department_id"],
        {"department_total": "CAST(sum(total_cost) AS decimal(38,4))"},
    )
    departments = totals.join(star.dimension("dim_department"), "department_id")
    return join_summary(costs_with_vendor, departments, ["department_id"]).selectExpr(
        "source_id AS record_id",
        "department_id",
        "department_name",
        "department_group",
        "vendor_name",
        "CAST(total_cost AS decimal(38,4)) AS total_cost",
        "department_total",
    )


def concession_totals(star: StarSchema) -> DataFrame:
    """Sum revenue and units per category across all gates, ranked by descending revenue."""
    sales = star.fact("fact_concessions_sales", "category", "revenue", "units_sold")
    totals = summarise(
        sales,
        ["category"],
        {
            "total_revenue": _cast_money("sum(revenue)"),
            "total_units": "sum(units_sold)",
        },
    )
    return number_rows(totals, _descending_order("total_revenue", "category")).select(
        "place", *totals.columns
    )


def sponsor_totals(star: StarSchema) -> DataFrame:
    """Rank sponsors by descending revenue. Rows with the same name, category and tier count as one sponsor."""
    group_columns = ["sponsor_name", "category", "sponsorship_tier"]
    revenue = star.fact("fact_sponsorship_revenue", "sponsor_id", "amount")
    revenue_by_id = summarise(revenue, ["sponsor_id"], {"amount": "sum(amount)"})
    joined = revenue_by_id.join(star.dimension("dim_sponsor"), "sponsor_id")
    totals = summarise(
        joined, group_columns, {"total_sponsorship_revenue": _cast_money("sum(amount)")}
    )
    return number_rows(
        totals, _descending_order("total_sponsorship_revenue", *group_columns)
    ).select("place", *totals.columns)


def incident_responses(star: StarSchema) -> DataFrame:
    """Compute incident count and mean response time by gate name, type and severity, ranked slowest first."""
    group_columns = ["incident_type", "severity"]
    per_gate = summarise(
        star.fact(
            "fact_security_incidents",
            "gate_id",
            *group_columns,
            "response_time_minutes",
        ),
        ["gate_id", *group_columns],
        {
            "incidents": "count(*)",
            "timed": "count(response_time_minutes)",
            "minutes": "sum(response_time_minutes)",
        },
    )
    summary = summarise(
        per_gate.join(star.dimension("dim_gate"), "gate_id"),
        ["gate_name", *group_columns],
        {
            "incident_count": "sum(incidents)",
            # A lower-precision dividend leaves the quotient enough scale to avoid double rounding.
            "avg_response_minutes": "try_divide(sum(minutes)::decimal(20,2), sum(timed))::decimal(38,6)",
        },
    )
    slowest_first = _descending_order(
        "avg_response_minutes", "gate_name", *group_columns
    )
    return number_rows(summary, slowest_first).select("place", *summary.columns)


def budget_lines(star: StarSchema) -> DataFrame:
    """Rank budget lines by descending variance percentage, which is null if it is undefined or overflows."""
    amount_columns = ["budgeted_amount", "actual_amount", "variance_amount"]
    lines = (
        star.fact("fact_department_budget", "department_id", *amount_columns)
        .join(star.dimension("dim_department"), "department_id")
        .selectExpr("source_id AS record_id", "department_name", *amount_columns)
        .withColumn(
            "variance_pct", variance_pct(col("variance_amount"), col("budgeted_amount"))
        )
    )
    ranked = number_rows(lines, _descending_order("variance_pct", "record_id"))
    return ranked.select(
        "record_id", "place", "department_name", *amount_columns, "variance_pct"
    )


def revenue_totals(star: StarSchema) -> DataFrame:
    """Return one row with each revenue stream's total and the grand total, which is null if any total is null."""
    revenue = union_all(
        star.fact(table, amount) for table, amount in REVENUE_STREAMS.values()
    )
    sums = {name: f"sum({amount})" for name, (_, amount) in REVENUE_STREAMS.items()}
    sums["total_event_revenue"] = " + ".join(sums.values())
    return summarise(
        revenue, [], {name: _cast_money(sql) for name, sql in sums.items()}
    )


def gate_activity(star: StarSchema) -> DataFrame:
    """Return attendance, wait time, incidents and revenue per gate. Facts are pre-aggregated to avoid join fan-out."""
    per_tier = summarise(
        star.fact("fact_ticket_sales", "tier_id", "gross_revenue"),
        ["tier_id"],
        {"sold": "sum(gross_revenue)"},
    )
    fact_aggregations = [
        (
            star.fact(
                "fact_gate_entries", "gate_id", "fans_entered", "avg_wait_time_minutes"
            ),
            {
                "fans": "sum(fans_entered)",
                "timed_fans": "sum(nvl2(avg_wait_time_minutes, fans_entered, NULL))",
                "minutes_waited": "sum(avg_wait_time_minutes * fans_entered)",
            },
        ),
        (star.fact("fact_security_incidents", "gate_id"), {"incidents": "count(*)"}),
        (
            star.fact("fact_concessions_sales", "gate_id", "revenue"),
            {"concessions": "sum(revenue)"},
        ),
        (
            per_tier.join(star.dimension("dim_ticket_tier"), "tier_id"),
            {"tickets": "sum(sold)"},
        ),
    ]
    gates = star.dimension("dim_gate")
    for records, measures in fact_aggregations:
        gates = gates.join(summarise(records, ["gate_id"], measures), "gate_id", "left")
    return gates.fillna(0, ["fans", "incidents"]).selectExpr(
        "gate_id",
        "gate_name",
        "zone",
        "fans",
        "try_divide(double(minutes_waited), timed_fans) AS avg_wait_minutes",
        "incidents",
        "try_divide(10000 * incidents, fans) AS incidents_per_10k_fans",
        f"{_cast_money('coalesce(concessions, 0)')} AS concessions_revenue",
        f"{_cast_money('coalesce(tickets, 0)')} AS ticket_revenue",
    )


# The eight reports that the mart is designed to support.
BUSINESS_REPORTS = {
    "ticket_revenue_by_tier": ticket_sales,
    "gate_wait_ranking": gate_waits,
    "staffing_cost_detail": staffing_costs,
    "concessions_by_category": concession_totals,
    "sponsor_revenue": sponsor_totals,
    "incident_matrix": incident_responses,
    "budget_variance": budget_lines,
    "total_event_revenue": revenue_totals,
}
