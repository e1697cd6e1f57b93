"""DuckDB SQL equivalents of the event operations checks and reports."""

# Maps each table to (feed, feed ID column, column constraints). A constraint is a maximum string length,
# a maximum number of integer digits, or the dimension that a foreign key references.
_RULES = {
    "dim_department": (
        "ops_dimensions",
        "member_id",
        {"department_name": 50, "department_group": 30},
    ),
    "dim_vendor": (
        "ops_dimensions",
        "member_id",
        {"vendor_name": 100, "vendor_category": 50, "contract_amount": 10},
    ),
    "dim_gate": (
        "ops_dimensions",
        "member_id",
        {"gate_name": 20, "zone": 20, "max_capacity_per_hour": None},
    ),
    "dim_ticket_tier": (
        "ops_dimensions",
        "member_id",
        {"tier_name": 50, "face_value": 8, "gate_id": "dim_gate"},
    ),
    "dim_sponsor": (
        "ops_dimensions",
        "member_id",
        {"sponsor_name": 100, "category": 50, "sponsorship_tier": 30},
    ),
    "fact_gate_entries": (
        "gate_entries",
        "entry_id",
        {
            "gate_id": "dim_gate",
            "entry_hour": None,
            "fans_entered": None,
            "avg_wait_time_minutes": 3,
        },
    ),
    "fact_security_incidents": (
        "security_incidents",
        "incident_id",
        {
            "gate_id": "dim_gate",
            "incident_type": 30,
            "severity": 10,
            "incident_hour": None,
            "response_time_minutes": 3,
        },
    ),
    "fact_ticket_sales": (
        "ops_revenue",
        "record_id",
        {"tier_id": "dim_ticket_tier", "quantity_sold": None, "gross_revenue": 12},
    ),
    "fact_concessions_sales": (
        "ops_revenue",
        "record_id",
        {"gate_id": "dim_gate", "category": 30, "units_sold": None, "revenue": 10},
    ),
    "fact_sponsorship_revenue": (
        "ops_revenue",
        "record_id",
        {"sponsor_id": "dim_sponsor", "revenue_category": 50, "amount": 12},
    ),
    "fact_staffing_cost": (
        "ops_costs",
        "record_id",
        {
            "department_id": "dim_department",
            "vendor_id": "dim_vendor",
            "workers_scheduled": None,
            "hours_per_worker": 3,
            "hourly_rate": 6,
        },
    ),
    "fact_department_budget": (
        "ops_costs",
        "record_id",
        {"department_id": "dim_department", "budgeted_amount": 12, "actual_amount": 12},
    ),
}
_CREW_COST = (
    "(workers_scheduled::DECIMAL(20,0) * hours_per_worker * hourly_rate)::DECIMAL(38,4)"
)
_COMPUTED_COLUMNS = {
    "fact_staffing_cost": _CREW_COST,
    "fact_department_budget": "actual_amount - budgeted_amount",
}

# One CTE per table with its deduplicated records, their IDs and their occurrence counts.
WITH_STAGING = "WITH " + ", ".join(f"""{table} AS (
        SELECT *, {key} AS id, count(*) AS deliveries FROM {feed}
        {f"WHERE mart_table = '{table}'" if feed.startswith("ops_") else ""} GROUP BY ALL
    )""" for table, (feed, key, _) in _RULES.items())


def _violated_rule_sql(column: str, constraint: int | str | None) -> str:
    size_checks = f"""
        WHEN typeof({column}) = 'VARCHAR' THEN CASE WHEN length({column}::VARCHAR) > {constraint} THEN 'length' END
        WHEN length(regexp_extract({column}::VARCHAR, '[0-9]+')) > {constraint} THEN 'precision'"""
    return f"CASE WHEN {column} IS NULL THEN 'not_null' {size_checks if isinstance(constraint, int) else ''} END"


def _is_valid_sql(column: str, constraint: int | str | None) -> str:
    if isinstance(constraint, str):
        return f"{column} IN (SELECT id FROM loaded_{constraint})"
    return f"{_violated_rule_sql(column, constraint)} IS NULL"


_VIOLATION_QUERIES = [
    f"SELECT '{table}' AS mart_table, id AS source_id, '{column}' AS column_name, {rule} AS rule FROM {table}"
    for table, (_, key, columns) in _RULES.items()
    for column, rule in {
        key: "CASE WHEN deliveries > 1 THEN 'primary_key' END",
        **{
            name: _violated_rule_sql(name, constraint)
            for name, constraint in columns.items()
        },
    }.items()
]

MART_CONSTRAINT_REPORT = f"{WITH_STAGING} SELECT * FROM ({' UNION ALL '.join(_VIOLATION_QUERIES)}) WHERE rule IS NOT NULL"

MART_ORPHAN_REPORT = WITH_STAGING + " UNION ALL ".join(
    f"""SELECT '{table}' AS mart_table, '{column}' AS column_name, {column} AS missing_id, count(*) AS orphan_records
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
    for table, (_, _, columns) in _RULES.items()
    for column, parent in columns.items()
    if isinstance(parent, str)
)

_LOADED_CTES = ", ".join(
    f"loaded_{table} AS (SELECT * FROM {table} WHERE {' AND '.join(_is_valid_sql(*rule) for rule in columns.items())})"
    for table, (_, _, columns) in _RULES.items()
)

EVENT_MART_JOB = f"{WITH_STAGING}, {_LOADED_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS mart_table, (SELECT count(*) FROM {table}) AS offered_rows, count(*) AS loaded_rows,
        (SELECT count(*) FROM {table}) - count(*) AS rejected_rows,
        sum({_COMPUTED_COLUMNS.get(table, "NULL")})::DECIMAL(38,4) AS computed_total
    FROM loaded_{table}"""
    for table in _RULES
)

INCIDENT_IDENTITY_APPEND = """
SELECT incident_id, row_number() OVER (ORDER BY quarter NULLS LAST, incident_id) AS identity,
    dense_rank() OVER (ORDER BY quarter NULLS LAST)::INT AS batch_no, gate_id, incident_type, severity
FROM (
    SELECT DISTINCT *, date_trunc('quarter', make_timestamp(epoch_us(occurred_at))) AS quarter FROM security_incidents
)
"""

TICKET_REVENUE_BY_TIER = f"""
{WITH_STAGING}
SELECT record_id, row_number() OVER (ORDER BY gross_revenue DESC NULLS LAST, record_id) AS place,
    tier_name, face_value, quantity_sold, gross_revenue
FROM fact_ticket_sales JOIN dim_ticket_tier ON tier_id = member_id
"""

GATE_WAIT_RANKING = f"""
{WITH_STAGING}
SELECT entry_id, row_number() OVER (ORDER BY avg_wait_time_minutes DESC NULLS LAST, entry_id) AS place,
    gate_name, zone, entry_hour, fans_entered, avg_wait_time_minutes
FROM fact_gate_entries f JOIN dim_gate ON f.gate_id = member_id
"""

STAFFING_COST_DETAIL = f"""
{WITH_STAGING}
SELECT record_id, department_id, d.department_name, d.department_group, v.vendor_name, {_CREW_COST} AS total_cost,
    sum({_CREW_COST}) OVER (PARTITION BY department_id) AS department_total
FROM fact_staffing_cost JOIN dim_department d ON department_id = d.id JOIN dim_vendor v ON vendor_id = v.id
"""

CONCESSIONS_BY_CATEGORY = f"""
{WITH_STAGING}
SELECT row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, category NULLS LAST) AS place,
    category, sum(revenue) AS total_revenue, sum(units_sold)::BIGINT AS total_units
FROM fact_concessions_sales GROUP BY category
"""

SPONSOR_REVENUE = f"""
{WITH_STAGING}
SELECT row_number() OVER (
        ORDER BY sum(amount) DESC NULLS LAST,
            sponsor_name NULLS LAST, s.category NULLS LAST, sponsorship_tier NULLS LAST
    ) AS place,
    sponsor_name, s.category, sponsorship_tier, sum(amount) AS total_sponsorship_revenue
FROM fact_sponsorship_revenue JOIN dim_sponsor s ON sponsor_id = member_id
GROUP BY sponsor_name, s.category, sponsorship_tier
"""

INCIDENT_MATRIX = f"""
{WITH_STAGING},
cells AS (
    SELECT gate_name, incident_type, severity, count(*) AS incident_count,
        (sum(response_time_minutes) * 1000000)::HUGEINT AS millionths, count(response_time_minutes) AS timed,
        (sign(millionths) * ((2 * abs(millionths) + timed) // (2 * timed)) * 0.000001)::DECIMAL(38,6) AS mean
    FROM fact_security_incidents f JOIN dim_gate ON f.gate_id = member_id GROUP BY gate_name, incident_type, severity
)
SELECT row_number() OVER (
        ORDER BY mean DESC NULLS LAST, gate_name NULLS LAST, incident_type NULLS LAST, severity NULLS LAST
    ) AS place,
    gate_name, incident_type, severity, incident_count, mean AS avg_response_minutes
FROM cells
"""

BUDGET_VARIANCE = f"""
{WITH_STAGING},
lines AS (
    SELECT record_id, department_name, budgeted_amount, actual_amount,
        (actual_amount - budgeted_amount)::DECIMAL(17,2) AS variance_amount,
        (variance_amount::DECIMAL(30,2) * 1000000)::HUGEINT AS top,
        nullif((budgeted_amount::DECIMAL(30,2) * 100)::HUGEINT, 0) AS bottom,
        try_cast(
            sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // (2 * abs(bottom))) * 0.01 AS DECIMAL(6,2)
        ) AS variance_pct
    FROM fact_department_budget JOIN dim_department ON department_id = member_id
)
SELECT record_id, row_number() OVER (ORDER BY variance_pct DESC NULLS LAST, record_id) AS place,
    department_name, budgeted_amount, actual_amount, variance_amount, variance_pct
FROM lines
"""

TOTAL_EVENT_REVENUE = f"""
{WITH_STAGING}
SELECT *, total_ticket_revenue + total_concessions_revenue + total_sponsorship_revenue AS total_event_revenue
FROM (
    SELECT (SELECT sum(gross_revenue) FROM fact_ticket_sales) AS total_ticket_revenue,
        (SELECT sum(revenue) FROM fact_concessions_sales) AS total_concessions_revenue,
        (SELECT sum(amount) FROM fact_sponsorship_revenue) AS total_sponsorship_revenue
)
"""

GATE_SCORECARD = f"""
{WITH_STAGING}
SELECT gate_id, gate_name, zone, fans, avg_wait_minutes, incidents,
    10000 * incidents / nullif(fans, 0) AS incidents_per_10k_fans, concessions_revenue, ticket_revenue
FROM (
    SELECT g.id AS gate_id, gate_name, zone,
        (SELECT coalesce(sum(fans_entered), 0)::BIGINT FROM fact_gate_entries WHERE gate_id = g.id) AS fans,
        (
            SELECT sum(avg_wait_time_minutes::DOUBLE * fans_entered) / nullif(sum(fans_entered), 0)
            FROM fact_gate_entries WHERE gate_id = g.id AND avg_wait_time_minutes IS NOT NULL
        ) AS avg_wait_minutes,
        (SELECT count(*) FROM fact_security_incidents WHERE gate_id = g.id) AS incidents,
        (SELECT coalesce(sum(revenue), 0) FROM fact_concessions_sales WHERE gate_id = g.id) AS concessions_revenue,
        (
            SELECT coalesce(sum(gross_revenue), 0)
            FROM fact_ticket_sales JOIN dim_ticket_tier t ON tier_id = t.id WHERE t.gate_id = g.id
        ) AS ticket_revenue
    FROM dim_gate g
)
"""
