"""DuckDB SQL equivalents of the season dashboard panels."""

from cohortlens.plans.sql_parts import JSON_OBJECT, json_array_elements, typed

_DECIMAL_TYPE = "DECIMAL(30,12)"

_PANEL_ENTRIES = " UNION ALL ".join(
    f"""SELECT document_id, '{panel}' AS panel, {typed("e", "$.season", "INT")} AS season,
        {typed("e", f"$.{label}", "VARCHAR", kinds="'VARCHAR'")} AS label,
        coalesce({typed("e", "$.attendance", "BIGINT")}, 0) AS attendance,
        coalesce({typed("e", "$.capacity_pct", _DECIMAL_TYPE)}, 0) AS capacity,
        coalesce({typed("e", "$.revenue", _DECIMAL_TYPE)}, 0) AS revenue
    FROM (SELECT document_id, unnest({json_array_elements("doc", f"$.raw.{panel}")}) AS e FROM documents)"""
    for panel, label in {
        "games": "opponent",
        "tickets": "tier",
        "gameday": "category",
    }.items()
)

_WITH_SELECTIONS = f"""
WITH documents AS (
    SELECT * FROM (SELECT document_id, school, {JSON_OBJECT} AS doc FROM season_documents) WHERE doc IS NOT NULL
),
entries AS MATERIALIZED ({_PANEL_ENTRIES}),
selections AS (
    SELECT document_id, 'all' AS selection FROM documents
    UNION SELECT document_id, season::VARCHAR FROM entries WHERE panel = 'games' AND season IS NOT NULL
),
chosen AS (
    SELECT * FROM selections JOIN entries USING (document_id) WHERE selection = 'all' OR selection = season::VARCHAR
)
"""


def _format_dollars(amount: str) -> str:
    return f"""'$' || CASE
        WHEN abs({amount}) >= 1000000 THEN (round({amount}, -4) / 1000000)::DECIMAL(30,2) || 'M'
        WHEN abs({amount}) >= 1000 THEN (round({amount}, -3) / 1000)::BIGINT || 'K'
        ELSE round({amount})::BIGINT::VARCHAR
    END"""


SEASON_DASHBOARD_JOB = f"""
{_WITH_SELECTIONS},
sums AS (
    SELECT document_id, selection,
        coalesce(sum(revenue) FILTER (panel = 'tickets'), 0) AS tickets,
        coalesce(sum(revenue) FILTER (panel = 'gameday'), 0) AS gameday,
        count(*) FILTER (panel = 'games') AS games,
        coalesce(sum(attendance) FILTER (panel = 'games'), 0)::BIGINT AS attendance,
        coalesce(sum(capacity) FILTER (panel = 'games'), 0) AS capacity
    FROM selections LEFT JOIN chosen USING (document_id, selection) GROUP BY document_id, selection
)
SELECT document_id, selection, school, tickets::DOUBLE AS ticket_revenue, gameday::DOUBLE AS gameday_revenue,
    games, attendance, capacity / greatest(games, 1) AS avg_capacity,
    {_format_dollars("tickets")} AS ticket_label, {_format_dollars("gameday")} AS gameday_label,
    (round((capacity * 1000000000)::HUGEINT / (greatest(games, 1) * 1000000)) / 10)::DECIMAL(30,1) || '%'
        AS capacity_label
FROM sums JOIN documents USING (document_id)
"""

SEASON_REVENUE_BREAKDOWN = f"""
{_WITH_SELECTIONS}
SELECT document_id, selection, panel,
    row_number() OVER (
        PARTITION BY document_id, selection, panel ORDER BY sum(revenue) DESC, label NULLS LAST
    )::INT AS place,
    label, sum(revenue)::DOUBLE AS revenue
FROM chosen WHERE panel != 'games' GROUP BY document_id, selection, panel, label
"""

# The ICU 'en' locale has no collation rules of its own, so it uses the Unicode root collation.
OPPONENT_ATTENDANCE = f"""
{_WITH_SELECTIONS},
games AS (SELECT * FROM chosen WHERE panel = 'games')
SELECT document_id, selection,
    row_number() OVER (
        PARTITION BY document_id, selection ORDER BY is_total, icu_sort_key(opponent, 'en') NULLS LAST, opponent
    )::INT AS place,
    opponent, is_total, games, attendance::BIGINT AS attendance
FROM (
    SELECT document_id, selection, label AS opponent, false AS is_total,
        count(*) AS games, sum(attendance) AS attendance
    FROM games GROUP BY document_id, selection, label
    UNION ALL
    SELECT document_id, selection, 'Total', true, count(panel), coalesce(sum(attendance), 0)
    FROM selections LEFT JOIN games USING (document_id, selection) GROUP BY document_id, selection
)
"""

SEASON_CAPACITY_TREND = f"""
{_WITH_SELECTIONS}
SELECT document_id, school, season, count(*) AS games, avg(capacity) AS avg_capacity
FROM entries JOIN documents USING (document_id) WHERE panel = 'games' AND season IS NOT NULL GROUP BY ALL
"""
