"""Build dashboard panels from season export documents.

Panels are computed for each dashboard ``selection``: 'all', and every season with at least one game.
Documents are parsed map-side, so only their subtotals are shuffled. All later aggregations and windows are keyed
by document, so group size is bounded by what already fits in a single input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collate,
    desc,
    expr,
    format_number,
    row_number,
    when,
)

from cohortlens.execution import ensure_parallelism
from cohortlens.functions import amounts
from cohortlens.functions.aggregates import total
from cohortlens.functions.json_parsing import is_object
from cohortlens.functions.text import compact_currency, percent_label
from cohortlens.functions.variant import (
    any_number,
    array_elements,
    integer,
    long,
    string,
)
from cohortlens.operators.documents import JsonField, get_schema_paths, parse_objects
from cohortlens.operators.rollup import summarise

_SEASON = JsonField("$.season", integer)
_REVENUE = JsonField("$.revenue", any_number)

# Element schemas for the three arrays under ``raw``.
LIST_SCHEMAS = {
    "games": {
        "season": _SEASON,
        "label": JsonField("$.opponent", string),
        "attendance": JsonField("$.attendance", long),
        "capacity": JsonField("$.capacity_pct", any_number),
    },
    "tickets": {
        "season": _SEASON,
        "label": JsonField("$.tier", string),
        "revenue": _REVENUE,
    },
    "gameday": {
        "season": _SEASON,
        "label": JsonField("$.category", string),
        "revenue": _REVENUE,
    },
}

SCHEMA_PATHS = tuple(
    path
    for panel, schema in LIST_SCHEMAS.items()
    for path in get_schema_paths(schema, f"$.raw.{panel}")
)

_REJECTION_REASON_SQL = f"""CASE WHEN document IS NOT NULL THEN NULL WHEN body IS NULL THEN 'no body'
    WHEN {is_object("body")} THEN 'too large' ELSE 'not a JSON object' END"""
_AMOUNT_COLUMNS = ("capacity", "revenue")
_DOCUMENT_COLUMNS = ["document_id", "school", "reason"]
_SELECTION_KEYS = ["document_id", "selection"]


def _read(column: str) -> str:
    fields = {
        panel: schema[column]
        for panel, schema in LIST_SCHEMAS.items()
        if column in schema
    }
    cases = " ".join(
        f"WHEN '{panel}' THEN {field.read('entry', field.path)}"
        for panel, field in fields.items()
    )
    return f"CASE panel {cases} END AS {column}"


def compute_subtotals(documents: DataFrame) -> DataFrame:
    """Compute entry counts and exact sums per document, array (``panel``), season and label, as input to all panels.

    An empty array yields one row with zero ``entries``, so its document still reports zero totals. An unparseable
    document yields one row with a null panel and the rejection ``reason``.
    """
    map_args = ", ".join(
        f"'{panel}', {array_elements('document', f'$.raw.{panel}')}"
        for panel in LIST_SCHEMAS
    )
    entries = (
        parse_objects(ensure_parallelism(documents), "body", SCHEMA_PATHS)
        .selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason")
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            f"explode_outer(IF(reason IS NULL, map({map_args}), NULL)) AS (panel, list)",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS, "panel", "posexplode_outer(list) AS (entry_no, entry)"
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "panel",
            "entry_no",
            *map(_read, ("season", "label", "attendance", *_AMOUNT_COLUMNS)),
        )
        .withColumns({name: expr(amounts.of(name)) for name in _AMOUNT_COLUMNS})
    )
    counts = {"entries": "count(entry_no)", "attendance": total("attendance")}
    sums = {name: amounts.total(name) for name in _AMOUNT_COLUMNS}
    return summarise(
        entries, [*_DOCUMENT_COLUMNS, "panel", "season", "label"], counts | sums
    )


def unreadable(subtotals: DataFrame) -> DataFrame:
    """Return the documents that could not be parsed, with the rejection reason."""
    return subtotals.filter("reason IS NOT NULL").select(*_DOCUMENT_COLUMNS)


def _expand_by_selection(subtotals: DataFrame) -> DataFrame:
    """Emit each row for the 'all' selection, and again for its season if that season has a game."""
    season_has_games = (
        "bool_or(panel = 'games') OVER (PARTITION BY document_id, season)"
    )
    return (
        subtotals.filter("panel IS NOT NULL")
        .repartition("document_id")
        .selectExpr(
            "*", f"IF({season_has_games}, string(season), NULL) AS own_selection"
        )
        .selectExpr("*", "explode(array('all', own_selection)) AS selection")
        .filter("selection IS NOT NULL")
    )


def filter_by_selection(panel: DataFrame, selection: str | int | None) -> DataFrame:
    """Filter a panel to the 'all' selection or one season. Return every row if ``selection`` is None."""
    return (
        panel if selection is None else panel.filter(col("selection") == str(selection))
    )


def _format_dollars(amount: str) -> Column:
    exact_label = compact_currency(col(f"{amount}.exact"), "$", million_digits=2)
    approx_label = expr(f"format_string('$%.2fM', {amount}.rough / 1e6)")
    return when(expr(amounts.is_exact(amount)), exact_label).otherwise(approx_label)


def _format_capacity() -> Column:
    exact_label = percent_label(expr("coalesce(try_divide(capacity.exact, games), 0)"))
    approx_label = expr("format_string('%.1f%%', 100 * capacity.rough / games)")
    return when(expr(amounts.is_exact("capacity")), exact_label).otherwise(approx_label)


def headlines(subtotals: DataFrame) -> DataFrame:
    """Return the dashboard's headline KPIs as numeric values and display labels."""
    totals = summarise(
        _expand_by_selection(subtotals),
        [*_SELECTION_KEYS, "school"],
        {
            "tickets": amounts.total("revenue", where="panel = 'tickets'"),
            "gameday": amounts.total("revenue", where="panel = 'gameday'"),
            "games": "sum(entries) FILTER (WHERE panel = 'games')",
            "attendance": "sum(attendance)",
            "capacity": amounts.total("capacity"),
        },
    )
    return totals.select(
        *_SELECTION_KEYS,
        "school",
        expr(amounts.value("tickets")).alias("ticket_revenue"),
        expr(amounts.value("gameday")).alias("gameday_revenue"),
        "games",
        "attendance",
        expr(amounts.mean("capacity", "games")).alias("avg_capacity"),
        _format_dollars("tickets").alias("ticket_label"),
        _format_dollars("gameday").alias("gameday_label"),
        _format_capacity().alias("capacity_label"),
        format_number("attendance", 0).alias("attendance_label"),
    )


def revenue_breakdown(subtotals: DataFrame) -> DataFrame:
    """Return ticket revenue by tier and gameday revenue by category, ranked by descending revenue."""
    sales = _expand_by_selection(subtotals).filter("panel != 'games' AND entries > 0")
    totals = summarise(
        sales,
        [*_SELECTION_KEYS, "panel", "label"],
        {"amount": amounts.total("revenue")},
    )
    sort_order = [desc("revenue"), desc("amount.exact"), asc_nulls_last("label")]
    rank = row_number().over(
        Window.partitionBy(*_SELECTION_KEYS, "panel").orderBy(*sort_order)
    )
    totals = totals.withColumn("revenue", expr(amounts.value("amount")))
    return totals.select(
        *_SELECTION_KEYS, "panel", rank.alias("place"), "label", "revenue"
    )


def opponents(subtotals: DataFrame) -> DataFrame:
    """Return games and attendance by opponent in Unicode collation order, then a total row, even with no games."""
    games = (
        _expand_by_selection(subtotals.filter("panel = 'games'"))
        .selectExpr(
            "*", "stack(2, label, false, 'Total', true) AS (opponent, is_total)"
        )
        .filter("is_total OR entries > 0")
    )
    aggregates = {"games": "sum(entries)", "attendance": "sum(attendance)"}
    totals = summarise(games, [*_SELECTION_KEYS, "opponent", "is_total"], aggregates)
    collation_order = collate("opponent", "UNICODE").asc_nulls_last()
    window = Window.partitionBy(*_SELECTION_KEYS).orderBy(
        "is_total", collation_order, "opponent"
    )
    return totals.select(
        *_SELECTION_KEYS,
        row_number().over(window).alias("place"),
        "opponent",
        "is_total",
        *aggregates,
    )


def capacity_by_season(subtotals: DataFrame) -> DataFrame:
    """Return average stadium occupancy per season. This is a trend panel, so the selection does not apply."""
    keys = ["document_id", "school", "season"]
    games = subtotals.filter("panel = 'games' AND season IS NOT NULL")
    seasons = summarise(
        games, keys, {"games": "sum(entries)", "capacity": amounts.total("capacity")}
    )
    return seasons.selectExpr(
        *keys, "games", f"{amounts.mean('capacity', 'games')} AS avg_capacity"
    )
