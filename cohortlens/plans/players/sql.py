"""DuckDB SQL equivalents of the player analyses."""

from cohortlens.plans.appearances.columns import (
    IDENTITY_COLUMNS,
    AVERAGED_COLUMNS,
    SUMMED_COLUMNS,
)
from cohortlens.plans.players.market import VALUE_METRICS
from cohortlens.plans.players.rollup import PER_90
from cohortlens.plans.sql_parts import (
    correlation_matrix,
    nullify_non_finite,
    pearson,
    unpivot,
)


def summed(name: str) -> str:
    """Return SQL that sums a per-match statistic, aliased to the same column name."""
    return f"coalesce(sum({name}), 0)::{'DOUBLE' if name.startswith('expected_') else 'BIGINT'} AS {name}"


PLAYER_ROLLUP = f"""
SELECT player_id,
    {", ".join(f"arg_min({name}, row_id) AS {name}" for name in IDENTITY_COLUMNS)},
    count(DISTINCT match_id) AS matches_played,
    {", ".join(map(summed, SUMMED_COLUMNS))},
    {", ".join(f"avg({name}) AS {name}" for name in AVERAGED_COLUMNS)}
FROM {nullify_non_finite("appearances")} WHERE player_id IS NOT NULL GROUP BY player_id
"""

PLAYERS = f"""
SELECT *,
    {", ".join(f"coalesce(({total}) / nullif(minutes_played, 0) * 90, 0) AS {rate}" for rate, total in PER_90.items())}
FROM ({PLAYER_ROLLUP})
"""

PLAYER_PER90_RATES = (
    f"SELECT player_id, minutes_played, {', '.join(PER_90)} FROM ({PLAYERS})"
)


def _sum_micros_sql(name: str) -> str:
    return f"sum(round({name} * 1e6)::HUGEINT)"


_COUNT_RATES = (
    "goals",
    "assists",
    "shots_on_target",
    "key_passes",
    "successful_dribbles",
    "tackles",
    "interceptions",
    "clearances",
    "blocks",
    "recoveries",
)
# Metric -> (value, sort key). The sort key is a ratio of integers with the same ordering as the value.
_RANKED_METRICS = {
    **{f"{name}_p90": (f"{name}_p90", f"{name}_p90") for name in _COUNT_RATES},
    "xg_p90": ("xg_p90", "coalesce(xg / nullif(minutes_played, 0), 0)"),
    "xa_p90": ("xa_p90", "coalesce(xa / nullif(minutes_played, 0), 0)"),
    "pass_accuracy": ("pass_accuracy", "passing"),
    "distance_covered_km": ("distance_covered_km", "distance"),
    "stamina_score": ("stamina_score", "stamina"),
    "matches_played": ("matches_played", "matches_played"),
    "cards_p90_inverse": ("max(cards_p90) OVER () - cards_p90", "0 - cards_p90"),
    "shot_stopping": (
        "NULL",
        "CASE WHEN faced > 0 THEN coalesce(saves * saved / nullif(minutes_played * faced, 0), 0) END",
    ),
}
_UNPIVOTED_METRICS = " UNION ALL ".join(
    f"""SELECT player_id, '{metric}' AS metric, position, ({value})::DOUBLE AS metric_value, ({key})::DOUBLE AS sort_key
    FROM players"""
    for metric, (value, key) in _RANKED_METRICS.items()
)

_PERCENTILES = f"""
WITH exact AS (
    SELECT player_id, {_sum_micros_sql("expected_goals_xg")} AS xg, {_sum_micros_sql("expected_assists_xa")} AS xa,
        {_sum_micros_sql("pass_accuracy")} / count(pass_accuracy) AS passing,
        {_sum_micros_sql("distance_covered_km")} / count(distance_covered_km) AS distance,
        {_sum_micros_sql("stamina_score")} / count(stamina_score) AS stamina,
        {_sum_micros_sql("save_percentage")} AS saved, count(save_percentage) AS faced
    FROM {nullify_non_finite("appearances")} GROUP BY player_id
),
players AS MATERIALIZED (SELECT * FROM ({PLAYERS}) JOIN exact USING (player_id))
SELECT player_id, metric, position, metric_value,
    CASE WHEN position IS NOT NULL AND sort_key IS NOT NULL THEN
        50 * (rank() OVER peers + count(sort_key) OVER peers) / count(sort_key) OVER (PARTITION BY position, metric)
    END AS percentile
FROM ({_UNPIVOTED_METRICS})
WINDOW peers AS (PARTITION BY position, metric ORDER BY sort_key NULLS LAST)
"""

POSITION_PERCENTILES = f"SELECT * FROM ({_PERCENTILES}) WHERE metric != 'shot_stopping'"

PLAYER_VALUE_SCORES = f"""
SELECT player_id, position, att AS score_attacking, cre AS score_creativity, def AS score_defensive,
    phy AS score_physical, rel AS score_reliability,
    CASE position
        WHEN 'Defender' THEN 0.10 * att + 0.15 * cre + 0.45 * def + 0.15 * phy + 0.15 * rel
        WHEN 'Midfielder' THEN 0.25 * att + 0.25 * cre + 0.25 * def + 0.10 * phy + 0.15 * rel
        WHEN 'Forward' THEN 0.45 * att + 0.20 * cre + 0.05 * def + 0.10 * phy + 0.20 * rel
        WHEN 'Goalkeeper' THEN 0.55 * stopping + 0.20 * passing + 0.25 * rel
    END AS value_score
FROM (
    SELECT player_id, position,
        avg(percentile) FILTER (
            metric IN ('goals_p90', 'assists_p90', 'xg_p90', 'xa_p90', 'shots_on_target_p90')
        ) AS att,
        avg(percentile) FILTER (metric IN ('key_passes_p90', 'successful_dribbles_p90', 'pass_accuracy')) AS cre,
        avg(percentile) FILTER (
            metric IN ('tackles_p90', 'interceptions_p90', 'clearances_p90', 'blocks_p90', 'recoveries_p90')
        ) AS def,
        avg(percentile) FILTER (metric IN ('distance_covered_km', 'stamina_score')) AS phy,
        avg(percentile) FILTER (metric IN ('matches_played', 'cards_p90_inverse')) AS rel,
        avg(percentile) FILTER (metric = 'shot_stopping') AS stopping,
        avg(percentile) FILTER (metric = 'pass_accuracy') AS passing
    FROM ({_PERCENTILES}) GROUP BY player_id, position
)
"""

SCORED_PLAYERS = f"SELECT p.*, value_score FROM ({PLAYERS}) p JOIN ({PLAYER_VALUE_SCORES}) USING (player_id)"

_ORDER_BY_SCORE_DESC = "ORDER BY round(value_score, 9) DESC, player_id"

VALUE_SCORE_LEADERBOARDS = f"""
WITH scored AS MATERIALIZED (
    SELECT player_id, player_name, team, position, player_name || ' (' || team || ')' AS label, value_score
    FROM ({SCORED_PLAYERS}) WHERE value_score IS NOT NULL
)
SELECT board, player_id, place, player_name, team, position, label, value_score
FROM (
    (SELECT 'overall' AS board, row_number() OVER ({_ORDER_BY_SCORE_DESC}) AS place, * FROM scored QUALIFY place <= 15)
    UNION ALL
    (
        SELECT 'position', row_number() OVER (PARTITION BY position {_ORDER_BY_SCORE_DESC}) AS place, *
        FROM scored QUALIFY place <= 8
    )
    UNION ALL
    SELECT 'team_best', row_number() OVER ({_ORDER_BY_SCORE_DESC}), *
    FROM (SELECT * FROM scored WHERE team IS NOT NULL QUALIFY row_number() OVER (PARTITION BY team {_ORDER_BY_SCORE_DESC}) = 1)
)
"""

SCORE_RATING_CORRELATIONS = correlation_matrix(
    SCORED_PLAYERS,
    "player_id",
    ("value_score", "player_rating", "performance_score"),
    "players",
)

_SCALED_VALUES = f"""
SELECT unnest(['raw', 'log']) AS scale, market_value_eur::HUGEINT AS whole,
    unnest([market_value_eur, CASE WHEN market_value_eur >= 0 THEN ln(1 + market_value_eur::DOUBLE) END]) AS v
FROM ({PLAYER_ROLLUP})
"""

MARKET_VALUE_HISTOGRAM = f"""
WITH known AS (SELECT * FROM ({_SCALED_VALUES}) WHERE v IS NOT NULL),
extents AS (
    SELECT scale, min(v) AS low, max(v) AS high, min(whole) AS whole_low, max(whole) AS whole_high,
        CASE WHEN min(v) = max(v) THEN 1 ELSE 40 END AS bins
    FROM known GROUP BY scale
),
placed AS (
    SELECT scale, v, CASE
        WHEN v = high THEN bins
        WHEN scale = 'raw' THEN 1 + (whole - whole_low) * 40 // (whole_high - whole_low)
        ELSE least(1 + floor(round((v - low) * 40 / (high - low), 11)), 40)
    END::INT AS bin
    FROM known JOIN extents USING (scale)
)
SELECT scale, bin, low + (high - low) * (bin - 1) / bins AS lower_edge, low + (high - low) * bin / bins AS upper_edge,
    count(v) AS players
FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM extents) LEFT JOIN placed USING (scale, bin)
GROUP BY scale, bin, low, high, bins
"""

MARKET_VALUE_SKEWNESS = f"""
SELECT scale, count(v) AS players,
    CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END AS skewness
FROM (VALUES ('raw'), ('log')) scales(scale) LEFT JOIN ({_SCALED_VALUES}) USING (scale) GROUP BY scale
"""

VALUE_DRIVERS = f"""
WITH long AS (
    SELECT position, CASE WHEN market_value_eur >= 0 THEN ln(1 + market_value_eur::DOUBLE) END AS y,
        {unpivot(VALUE_METRICS, "metric", "x")}
    FROM ({PLAYERS})
),
cells AS (
    SELECT cohort, unnest({list(VALUE_METRICS)}) AS metric
    FROM (SELECT unnest(['all', 'Goalkeeper', 'Defender', 'Midfielder', 'Forward']) AS cohort)
)
SELECT *,
    row_number() OVER (PARTITION BY cohort ORDER BY round(abs(correlation), 9) DESC NULLS LAST, metric)::INT AS place
FROM (
    SELECT cohort, cells.metric, count(x + y) AS players, {pearson("x", "y")} AS correlation
    FROM cells LEFT JOIN long ON cells.metric = long.metric AND cohort IN ('all', position)
    GROUP BY cohort, cells.metric
)
"""
