"""DuckDB reference queries for the advertising reports."""

from cohortlens.plans.sql_parts import nullify_non_finite, divide_half_even


def _parse_bigint_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[0-9]{{1,18}}') THEN trim({expr}, ' ')::BIGINT END"


_PARSED = f"""
SELECT *, {_parse_bigint_sql("string_split(game_date, '/')[-1]")} AS year,
    {_parse_bigint_sql("replace(cost_per_30s_ad, ',', '')")} AS ad_cost,
    {_parse_bigint_sql("replace(average_viewers, ',', '')")} AS viewers
FROM {nullify_non_finite("broadcasts")}
"""

AD_HISTORY_JOB = f"""
SELECT row_id, competition, game, CASE WHEN year < 100 THEN year + 1900 ELSE year END AS year,
    winning_team, network, ad_cost, ad_cost / 1000 AS ad_cost_k,
    viewers / 1000000 AS viewers_m, tv_rating, attendance, ad_cost > 4000000 OR viewers > 110000000 AS notable
FROM ({_PARSED}) WHERE year IS NOT NULL AND ad_cost IS NOT NULL AND viewers IS NOT NULL
"""

AD_REJECTED_ROWS = f"""
SELECT * EXCLUDE (year, ad_cost, viewers), concat_ws('; ',
    CASE WHEN game_date IS NULL THEN 'game_date: missing' WHEN year IS NULL THEN 'game_date: unreadable' END,
    CASE WHEN cost_per_30s_ad IS NULL THEN 'cost_per_30s_ad: missing'
        WHEN ad_cost IS NULL THEN 'cost_per_30s_ad: unreadable' END,
    CASE WHEN average_viewers IS NULL THEN 'average_viewers: missing'
        WHEN viewers IS NULL THEN 'average_viewers: unreadable' END
) AS reason
FROM ({_PARSED}) WHERE year IS NULL OR ad_cost IS NULL OR viewers IS NULL
"""

AD_KEY_FACTS = f"""
SELECT competition, count(*) AS games, min(ad_cost) AS min_cost, max(ad_cost) AS max_cost, avg(ad_cost) AS avg_cost,
    max(viewers_m) AS peak_viewers_m, avg(viewers_m) AS avg_viewers_m, min(year) AS first_year, max(year) AS last_year,
    first(ad_cost ORDER BY year, row_id) AS first_cost, first(ad_cost ORDER BY year DESC, row_id) AS last_cost,
    (last_cost - first_cost) / nullif(first_cost, 0) * 100 AS growth_pct
FROM ({AD_HISTORY_JOB}) GROUP BY competition
"""

COSTLIEST_BROADCASTS = f"""
SELECT competition, row_number() OVER (PARTITION BY competition ORDER BY ad_cost DESC, row_id)::INT AS place,
    row_id, game, year, winning_team, network, ad_cost_k, viewers_m
FROM ({AD_HISTORY_JOB}) QUALIFY place <= 10
"""

NETWORK_AD_COSTS = f"""
SELECT network, count(*) AS games, contains(network, '/') AS is_shared,
    CASE WHEN NOT is_shared THEN {divide_half_even("sum(ad_cost)", "count(*) * 100")} / 10 END AS avg_ad_cost_k
FROM ({AD_HISTORY_JOB}) WHERE network IS NOT NULL GROUP BY network
"""
