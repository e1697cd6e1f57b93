"""DuckDB SQL equivalent of the valuation models' feature table."""

from cohortlens.plans.players.sql import PLAYERS

PLAYER_MODEL_FEATURES = f"""
SELECT player_id, goals_p90, assists_p90, xg_p90, xa_p90, shots_on_target_p90, key_passes_p90,
    pass_accuracy, player_rating, performance_score, age::DOUBLE AS age, matches_played::DOUBLE AS matches_played,
    (position = 'Forward')::DOUBLE AS pos_forward,
    (position = 'Goalkeeper')::DOUBLE AS pos_goalkeeper,
    (position = 'Midfielder')::DOUBLE AS pos_midfielder,
    ln(1 + market_value_eur::DOUBLE) AS log_market_value,
    ('0x' || left(md5('42:' || player_id), 8))::BIGINT % 10000 < 2000 AS is_test
FROM ({PLAYERS})
WHERE position IN ('Goalkeeper', 'Defender', 'Midfielder', 'Forward') AND market_value_eur >= 0
    AND pass_accuracy + player_rating + performance_score + age IS NOT NULL
"""
