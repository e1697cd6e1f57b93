"""DuckDB SQL equivalents of the league business reports."""

from cohortlens.plans.sql_parts import nullify_non_finite, numeric_summary, pearson

_SEASONS = nullify_non_finite("team_seasons")
_CONTRACTS = nullify_non_finite("player_contracts")
_LATEST_SEASON = f"(SELECT * FROM {_SEASONS} QUALIFY season = max(season) OVER ())"
_LATEST_CONTRACTS = f"""(
    SELECT *, ppg + 0.7 * rpg + 0.9 * apg + 0.5 * per AS performance_score
    FROM {_CONTRACTS} QUALIFY season = max(season) OVER ()
)"""

LEAGUE_BUSINESS_JOB = f"""
SELECT row_id, league, team_name, market_size, season, avg_attendance_pct, avg_ticket_price, total_revenue_m,
    wins, payroll_m, round_even(wins / nullif(payroll_m, 0) * 1000, 0) / 1000 AS wins_per_payroll_m,
    row_number() OVER (ORDER BY wins_per_payroll_m DESC NULLS LAST, row_id) AS efficiency_place
FROM {_LATEST_SEASON}
"""

REVENUE_MIX = f"""
SELECT row_id, revenue_type, league, team_name, season, amount_m
FROM {_LATEST_SEASON} UNPIVOT INCLUDE NULLS (
    amount_m FOR revenue_type IN (ticket_revenue_m, sponsorship_revenue_m, media_revenue_m, merch_revenue_m)
)
"""

PRICING_VS_DEMAND = f"""
SELECT *, CASE [
    sign(round(avg_attendance_pct - mean_attendance_pct, 11)), sign(round(avg_ticket_price - mean_ticket_price, 11))
]
    WHEN [1, -1] THEN 'room_to_raise' WHEN [-1, 1] THEN 'overpriced'
    ELSE CASE WHEN avg_attendance_pct + avg_ticket_price IS NOT NULL THEN 'in_line' END
END AS signal
FROM (
    SELECT row_id, league, team_name, market_size, season, avg_attendance_pct, avg_ticket_price, total_revenue_m,
        avg(avg_attendance_pct) OVER () AS mean_attendance_pct, avg(avg_ticket_price) OVER () AS mean_ticket_price
    FROM {_LATEST_SEASON}
)
"""

PAYROLL_WIN_TREND = f"""
SELECT count(*) AS team_seasons,
    CASE WHEN min(payroll_m) < max(payroll_m) THEN regr_slope(win_pct, payroll_m) END AS slope,
    CASE WHEN min(payroll_m) < max(payroll_m) THEN regr_intercept(win_pct, payroll_m) END AS intercept,
    pow({pearson("payroll_m", "win_pct")}, 2) AS r2
FROM team_seasons WHERE isfinite(payroll_m) AND isfinite(win_pct)
"""

MARKET_INCOME_TREND = f"""
SELECT season, market_size, count(*) AS team_seasons, avg(operating_income_m) AS avg_operating_income_m
FROM {_SEASONS} WHERE season IS NOT NULL AND market_size IS NOT NULL GROUP BY season, market_size
"""

_OVERVIEW_MEASURES = """
    count(*) AS contracts, count(DISTINCT team_name) AS teams, count(*) FILTER (age > 30) AS veterans,
    avg(ppg) AS avg_ppg, max(salary_m) AS top_salary_m,
    first(player_name ORDER BY salary_m DESC, row_id) FILTER (salary_m IS NOT NULL) AS top_paid_player
"""

CONTRACT_OVERVIEW = f"""
SELECT position, false AS is_total, {_OVERVIEW_MEASURES} FROM {_CONTRACTS} WHERE position IS NOT NULL GROUP BY position
UNION ALL SELECT 'Total', true, {_OVERVIEW_MEASURES} FROM {_CONTRACTS}
"""

CONTRACT_NUMERIC_SUMMARY = numeric_summary("player_contracts")

CONTRACT_SEARCH = f"""
SELECT row_id, league, player_name, team_name, position, season, salary_m
FROM {_CONTRACTS} WHERE contains(player_name, 'vane') AND position IN ('PG', 'SG')
"""

SALARY_PERFORMANCE_RESIDUALS = f"""
SELECT *, salary_m - expected_salary_m AS residual_m, residual_m > 0 AS overpaid
FROM (
    SELECT row_id, player_name, team_name, position, age, salary_m, performance_score,
        CASE WHEN count(DISTINCT performance_score) FILTER (salary_m IS NOT NULL) OVER () > 1 THEN
            regr_intercept(salary_m, performance_score) OVER ()
            + regr_slope(salary_m, performance_score) OVER () * performance_score
        END AS expected_salary_m
    FROM {_LATEST_CONTRACTS}
)
"""

BEST_CONTRACT_PER_TEAM = f"""
SELECT league, team_name, row_id, player_name, position, salary_m, performance_score,
    round_even(performance_score / nullif(salary_m, 0) * 100, 0) / 100 AS value_ratio
FROM {_LATEST_CONTRACTS} WHERE team_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league, team_name ORDER BY value_ratio DESC NULLS LAST, row_id) = 1
"""

# Fitting one intercept per band is equivalent to centring within bands, leaving two slopes with a closed-form solution.
AGE_CURVE_PANEL_JOB = f"""
WITH usable AS (
    SELECT *, ln(salary_m) AS x, ppg + 0.7 * rpg + 0.9 * apg + 0.5 * per AS z,
        CASE WHEN age < 21 THEN 1.12 WHEN age < 24 THEN 1.06 WHEN age <= 29 THEN 1 WHEN age <= 32 THEN 0.9
            ELSE 0.78 END AS band
    FROM {_CONTRACTS}
    WHERE player_name IS NOT NULL AND season IS NOT NULL AND age IS NOT NULL AND z IS NOT NULL AND salary_m > 0
    QUALIFY row_number() OVER (PARTITION BY league, player_name, season ORDER BY row_id) = 1
),
linked AS (
    SELECT a.*, b.salary_m AS next_salary_m, b.x AS y, CASE WHEN b.season IS NULL THEN 'open'
        WHEN b.season = max(b.season) OVER () THEN 'test' ELSE 'train' END AS split
    FROM usable a
    LEFT JOIN usable b ON a.league = b.league AND a.player_name = b.player_name AND a.season + 1 = b.season
),
bands AS (
    SELECT band, avg(x) AS mean_x, avg(z) AS mean_z, avg(y) AS mean_y, regr_sxx(y, x) AS xx, regr_sxx(y, z) AS zz,
        regr_sxy(x, z) AS xz, regr_sxy(x, y) AS xy, regr_sxy(z, y) AS zy
    FROM linked WHERE split = 'train' GROUP BY band
),
slopes AS (
    SELECT sum(xx) * sum(zz) - sum(xz) * sum(xz) AS determinant,
        (sum(xy) * sum(zz) - sum(zy) * sum(xz)) / determinant AS on_x,
        (sum(zy) * sum(xx) - sum(xy) * sum(xz)) / determinant AS on_z
    FROM bands HAVING count(*) = 5 AND determinant > 1e-12 * sum(xx) * sum(zz)
),
model AS (SELECT band, on_x, on_z, mean_y - on_x * mean_x - on_z * mean_z AS intercept FROM bands, slopes)
SELECT row_id, league, player_name, season, age, salary_m, next_salary_m, split,
    exp(intercept - (SELECT intercept FROM model WHERE band = 1)) AS learned_age_factor,
    nullif(exp(intercept + on_x * x + on_z * z), 'inf') AS predicted_salary_m,
    nullif(salary_m * band, 'inf') AS heuristic_salary_m
FROM linked LEFT JOIN model USING (band)
"""
