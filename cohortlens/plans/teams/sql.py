"""DuckDB SQL equivalents of the team analyses."""

from cohortlens.plans.appearances.columns import MATCH_COUNTS
from cohortlens.plans.players.sql import PLAYER_ROLLUP, summed
from cohortlens.plans.sql_parts import (
    correlation_matrix,
    nullify_non_finite,
    pearson,
    unpivot,
)
from cohortlens.plans.teams.profile import SELECTED_MEASURES, TEAM_MEASURES
from cohortlens.plans.teams.squads import COMPARISON_MEASURES

_TEAM_ROWS = (
    f"(SELECT * FROM {nullify_non_finite('appearances')} WHERE team IS NOT NULL)"
)
_RATE_AGGREGATES = "avg(pass_accuracy) AS avg_pass_accuracy, avg(save_percentage) AS avg_save_percentage"
_TOTALS = f"SELECT team, {', '.join(map(summed, MATCH_COUNTS))}, {_RATE_AGGREGATES} FROM {_TEAM_ROWS} GROUP BY team"


def _append_null_row(query: str) -> str:
    """Append an all-null row so that every measure is still reported when there are no teams."""
    return f"({query} UNION ALL BY NAME SELECT NULL AS team)"


TEAM_EXPLORATION_JOB = f"""
WITH members AS (
    SELECT team, arg_min(market_value_eur, row_id) AS worth
    FROM appearances WHERE player_id IS NOT NULL GROUP BY team, player_id
)
SELECT *,
    (SELECT count(*) FROM members WHERE members.team = totals.team) AS team_size,
    (SELECT coalesce(sum(worth), 0)::BIGINT FROM members WHERE members.team = totals.team) AS team_value,
    goals / nullif(shots, 0) AS goal_chance
FROM ({_TOTALS}) totals
"""

TEAM_ROLLUP = f"""
SELECT team, row_number() OVER (ORDER BY coalesce(sum(market_value_eur), 0) DESC, team) AS value_place,
    count(*) AS squad_size, avg(age) AS avg_age,
    coalesce(sum(market_value_eur), 0)::BIGINT AS total_market_value_eur, avg(market_value_eur) AS avg_market_value_eur,
    sum(goals)::BIGINT AS total_goals, sum(assists)::BIGINT AS total_assists,
    avg(pass_accuracy) AS avg_pass_accuracy, avg(distance_covered_km) AS avg_distance_km,
    avg(stamina_score) AS avg_stamina_score, avg(player_rating) AS avg_player_rating,
    sum(yellow_cards)::BIGINT AS total_yellow_cards, sum(red_cards)::BIGINT AS total_red_cards,
    sum(yellow_cards + red_cards)::BIGINT AS total_cards, sum(player_of_match_awards)::BIGINT AS total_player_of_match
FROM ({PLAYER_ROLLUP}) WHERE team IS NOT NULL GROUP BY team
"""

TEAM_RADAR = f"""
SELECT team, metric, value_place, raw_value,
    100 * (raw_value - min(raw_value) OVER teams)
        / nullif(round(max(raw_value) OVER teams - min(raw_value) OVER teams, 13), 0) AS scaled_value
FROM (SELECT team, value_place, {unpivot(COMPARISON_MEASURES, "metric", "raw_value")} FROM ({TEAM_ROLLUP}))
WINDOW teams AS (PARTITION BY metric)
QUALIFY value_place <= 5
"""

TEAM_VS_AVERAGE = f"""
WITH long AS (SELECT team, squad_size, avg_age, {unpivot(COMPARISON_MEASURES, "metric", "raw_value")} FROM ({TEAM_ROLLUP})),
members AS (
    SELECT false AS is_average, * FROM long
    UNION ALL
    SELECT true, 'Tournament Average', avg(squad_size), avg(avg_age), metric, avg(raw_value) FROM long GROUP BY metric
)
SELECT m.team, m.is_average, metric, m.raw_value, a.raw_value AS average_value,
    100 * m.raw_value / nullif(a.raw_value, 0) AS pct_of_average, m.squad_size, m.avg_age
FROM members m JOIN members a USING (metric) WHERE a.is_average
"""

TEAM_HEAD_TO_HEAD = f"""
SELECT metric, team, raw_value, pct_of_average, 'Tournament Average' AS rival, average_value AS rival_value,
    100 * average_value / nullif(average_value, 0) AS rival_pct_of_average
FROM ({TEAM_VS_AVERAGE}) WHERE NOT is_average QUALIFY team = min(team) OVER ()
"""

TEAM_CORRELATION_MATRIX = correlation_matrix(_TOTALS, "team", TEAM_MEASURES, "teams")

TEAM_PAIRWISE_TRENDS = f"""
WITH long AS (SELECT team, {unpivot(SELECTED_MEASURES, "measure", "v")} FROM {_append_null_row(_TOTALS)})
SELECT x.measure AS x_measure, y.measure AS y_measure, count(x.v + y.v) AS teams,
    CASE WHEN regr_sxx(y.v, x.v) > 1e-24 THEN regr_slope(y.v, x.v) END AS slope,
    CASE WHEN regr_sxx(y.v, x.v) > 1e-24 THEN regr_intercept(y.v, x.v) END AS intercept,
    pow({pearson("x.v", "y.v")}, 2) AS r2
FROM long x JOIN long y ON x.team IS NOT DISTINCT FROM y.team AND x.measure != y.measure
GROUP BY x.measure, y.measure
"""

TEAM_STAT_HISTOGRAMS = f"""
WITH known AS (SELECT * FROM (SELECT {unpivot(SELECTED_MEASURES, "measure", "v")} FROM ({_TOTALS})) WHERE v IS NOT NULL),
extents AS (
    SELECT measure, min(v) AS low, max(v) AS high, CASE WHEN low = high THEN 1 ELSE 10 END AS bins
    FROM known GROUP BY measure
)
SELECT measure, bin, low + (high - low) * (bin - 1) / bins AS lower_edge, low + (high - low) * bin / bins AS upper_edge,
    count(*) FILTER (bin = least(1 + floor(round((v - low) * bins / nullif(high - low, 0), 11)), bins)) AS teams
FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM extents) JOIN known USING (measure)
GROUP BY measure, bin, low, high, bins
"""

TEAM_STAT_DENSITY = f"""
WITH long AS (SELECT {unpivot(SELECTED_MEASURES, "measure", "v")} FROM ({_TOTALS})),
extents AS (
    SELECT measure, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(v), -0.2) AS bandwidth
    FROM long GROUP BY measure HAVING high - low > 1e-13
),
grid AS (
    SELECT measure, point, low - 3 * bandwidth + (high - low + 6 * bandwidth) * point / 199 AS x, bandwidth
    FROM (SELECT *, unnest(range(200))::INT AS point FROM extents)
)
SELECT * REPLACE (CASE WHEN density < 1e-100 THEN 0 ELSE density END AS density)
FROM (
    SELECT grid.*, avg(exp(-pow((x - v) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM grid JOIN long USING (measure) GROUP BY ALL
)
"""

TEAM_APPEARANCE_MEANS = f"""
SELECT team, {", ".join(f"avg({name}) AS {name}" for name in MATCH_COUNTS)}, {_RATE_AGGREGATES},
    avg(market_value_eur) AS market_value_eur
FROM {_TEAM_ROWS} GROUP BY team
"""

TEAM_EXPOSURE_CONFOUND = f"""
WITH teams AS (
    SELECT team, measure, coalesce(sum(minutes_played), 0)::DOUBLE AS exposure,
        coalesce(sum(v), 0) AS total, avg(v) AS mean
    FROM (SELECT team, minutes_played, {unpivot(MATCH_COUNTS, "measure", "v")} FROM {_TEAM_ROWS})
    GROUP BY team, measure
)
SELECT measure, count(team) AS teams,
    {pearson("exposure", "total")} AS sum_correlation, {pearson("exposure", "mean")} AS mean_correlation
FROM (SELECT unnest({list(MATCH_COUNTS)}) AS measure) LEFT JOIN teams USING (measure) GROUP BY measure
"""

TEAM_FEATURE_SCREENING = f"""
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS place
FROM (
    SELECT feature, count(v + market_value_eur) AS teams, {pearson("v", "market_value_eur")} AS correlation
    FROM (SELECT market_value_eur, {unpivot(TEAM_MEASURES, "feature", "v")} FROM {_append_null_row(TEAM_APPEARANCE_MEANS)})
    GROUP BY feature
)
"""

TEAM_REDUNDANT_PAIRS = f"""
WITH leading_features AS (SELECT feature, place FROM ({TEAM_FEATURE_SCREENING}) WHERE place <= 13)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.place AS place_a, b.place AS place_b,
    round(correlation, 3) AS correlation
FROM ({correlation_matrix(TEAM_APPEARANCE_MEANS, "team", TEAM_MEASURES, "teams")})
JOIN leading_features a ON a.feature = measure_a
JOIN leading_features b ON b.feature = measure_b
WHERE a.place < b.place AND abs(correlation) > 0.85
"""
