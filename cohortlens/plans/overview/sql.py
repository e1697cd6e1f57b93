"""DuckDB SQL equivalent of the overview's KPI tiles."""

from cohortlens.plans.advertising.sql import AD_HISTORY_JOB
from cohortlens.plans.transfers.sql import TRANSFER_VALUE_JOB

SUMMARY_DASHBOARD_JOB = f"""
WITH finals AS ({AD_HISTORY_JOB})
SELECT count(*) AS players, avg(market_value_m) AS avg_market_value_m, max(market_value_m) AS max_market_value_m,
    first(player_name ORDER BY market_value_m DESC, player_id) FILTER (market_value_m IS NOT NULL) AS top_player,
    coalesce(sum(total_goals), 0)::BIGINT AS total_goals,
    (SELECT count(*) FROM finals) AS games,
    (SELECT min(year) FROM finals) AS first_year,
    (SELECT max(year) FROM finals) AS last_year,
    (SELECT avg(ad_cost_k) FROM finals GROUP BY year ORDER BY year LIMIT 1) AS first_cost_k,
    (SELECT avg(ad_cost_k) FROM finals GROUP BY year ORDER BY year DESC LIMIT 1) AS last_cost_k,
    (SELECT max(viewers_m) FROM finals) AS peak_viewers_m
FROM ({TRANSFER_VALUE_JOB})
"""
