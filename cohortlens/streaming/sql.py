"""DuckDB batch queries that define the expected final result of each streaming query."""

from cohortlens.plans.operations.sql import WITH_STAGING
from cohortlens.plans.service.sql import STANDINGS_SNAPSHOTS

STREAM_PLAYER_TOTALS = """
SELECT player_id, count(*) AS match_rows, count(DISTINCT match_id) AS matches_played,
    coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(assists), 0)::BIGINT AS assists,
    coalesce(sum(minutes_played), 0)::BIGINT AS minutes_played,
    coalesce(sum(goals) / nullif(sum(minutes_played), 0) * 90, 0) AS goals_p90,
    avg(player_rating) FILTER (isfinite(player_rating)) AS avg_rating, max(received_at) AS last_received_at
FROM appearances WHERE player_id IS NOT NULL GROUP BY player_id
"""

STREAM_APPEARANCE_UPSERT = """
SELECT player_id, match_id, row_id, received_at, team, goals, assists, minutes_played,
    count(*) OVER (PARTITION BY player_id, match_id) AS versions
FROM appearances WHERE player_id IS NOT NULL AND match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY received_at DESC, row_id DESC) = 1
"""

STREAM_GATE_HOURLY_LOAD = f"""
{WITH_STAGING},
crowds AS (
    SELECT gate_id, floor(epoch(counted_at) / 3600) AS hour_no, count(*) AS readings, sum(fans_entered) AS entered,
        max(avg_wait_time_minutes) AS max_wait_minutes
    FROM fact_gate_entries GROUP BY ALL
),
trouble AS (
    SELECT gate_id, floor(epoch(occurred_at) / 3600) AS hour_no, count(*) AS incidents
    FROM fact_security_incidents GROUP BY ALL
)
SELECT h.gate_id, to_timestamp(hour_no * 3600) AS hour_start, gate_name, coalesce(readings, 0) AS readings,
    coalesce(entered, 0)::BIGINT AS fans, max_wait_minutes, fans / nullif(max_capacity_per_hour, 0) AS utilisation,
    coalesce(incidents, 0) AS incidents
FROM (SELECT * FROM crowds FULL JOIN trouble USING (gate_id, hour_no)) h JOIN dim_gate ON h.gate_id = member_id
WHERE hour_no IS NOT NULL
"""

STREAM_STANDINGS_UPSERT = STANDINGS_SNAPSHOTS
