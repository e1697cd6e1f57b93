"""DuckDB SQL equivalents of the transfer reports."""

from cohortlens.plans.sql_parts import nullify_non_finite, divide_half_even

TRANSFER_VALUE_JOB = f"""
SELECT player_id, arg_min(player_name, row_id) AS player_name, arg_min(nationality, row_id) AS nationality,
    arg_min(position, row_id) AS position, arg_min(club_name, row_id) AS club, arg_min(age, row_id) AS age,
    {divide_half_even("arg_min(market_value_eur, row_id)", "100000")} / 10 AS market_value_m,
    coalesce(sum(goals), 0)::BIGINT AS total_goals, coalesce(sum(assists), 0)::BIGINT AS total_assists,
    {divide_half_even("sum(round(player_rating * 1e6)::HUGEINT)", "count(player_rating) * 100000")} / 10 AS avg_rating,
    coalesce(sum(minutes_played), 0)::BIGINT AS total_minutes
FROM {nullify_non_finite("appearances")} WHERE player_id IS NOT NULL GROUP BY player_id
"""

TOP_PLAYERS_BY_VALUE = f"""
SELECT row_number() OVER (ORDER BY market_value_m DESC NULLS LAST, player_id) AS place,
    player_id, player_name, nationality, position, club, total_goals, total_assists, avg_rating, market_value_m
FROM ({TRANSFER_VALUE_JOB}) QUALIFY place <= 100
"""

POSITION_MARKET_VALUE = f"""
SELECT position, count(*) AS players, avg(market_value_m) AS avg_market_value_m
FROM ({TRANSFER_VALUE_JOB}) WHERE position IS NOT NULL GROUP BY position
"""

ELITE_SCORERS = f"""
SELECT player_id, row_number() OVER (ORDER BY market_value_m DESC, player_id) AS place,
    player_name, nationality, position, total_goals, total_assists, market_value_m
FROM ({TRANSFER_VALUE_JOB}) WHERE total_goals >= 10 AND market_value_m >= 50
"""
