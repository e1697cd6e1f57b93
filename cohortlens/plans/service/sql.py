"""DuckDB SQL equivalents of the flattened service documents and their reports."""

from cohortlens.plans.sql_parts import (
    JSON_OBJECT,
    json_array_elements,
    divide_half_even,
    pearson,
    typed,
)


def _text(node: str, path: str) -> str:
    return typed(node, path, "VARCHAR")


def _extract_stat(name: str) -> str:
    last_stat = f"list_filter({json_array_elements('entry', '$.stats')}, lambda stat: (stat ->> '$.name') = '{name}')[-1]"
    return typed(last_stat, "$.value", "DOUBLE")


_CLASSIFIED_RESPONSES = f"""(
    SELECT *, {JSON_OBJECT} AS doc,
        CASE WHEN status IS NULL THEN 'timeout' WHEN status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json' ELSE 'ok' END AS outcome
    FROM api_responses
)"""
_IS_LATEST = "row_number() OVER (PARTITION BY league, endpoint ORDER BY fetched_at DESC, response_id DESC) = 1"
_VALID_RESPONSES = f"(SELECT * FROM {_CLASSIFIED_RESPONSES} WHERE outcome = 'ok')"
_LATEST_VALID_RESPONSES = f"(SELECT * FROM {_VALID_RESPONSES} QUALIFY {_IS_LATEST})"
_LATEST_ATTEMPTS = f"(SELECT * FROM {_CLASSIFIED_RESPONSES} QUALIFY {_IS_LATEST})"

API_FAILED_RESPONSES = f"""
SELECT response_id, league, endpoint, fetched_at, status, outcome FROM {_CLASSIFIED_RESPONSES} WHERE outcome != 'ok'
"""

API_TEAMS_FLAT = f"""
SELECT league, {_text("t", "$.team.id")} AS team_id, {_text("t", "$.team.abbreviation")} AS abbreviation,
    {_text("t", "$.team.displayName")} AS display_name, {_text("t", "$.team.shortDisplayName")} AS short_name,
    {_text("t", "$.team.location")} AS location, {_text("t", "$.team.name")} AS nickname,
    coalesce({_text("t", "$.team.color")}, '') AS color, coalesce({_text("t", "$.team.logos[0].href")}, '') AS logo_url
FROM (
    SELECT league, unnest({json_array_elements("doc", "$.sports[0].leagues[0].teams")}) AS t
    FROM {_LATEST_VALID_RESPONSES} WHERE endpoint = 'teams'
)
"""

STANDINGS_SNAPSHOTS = f"""
WITH conferences AS (
    SELECT *, unnest({json_array_elements("doc", "$.children")}) AS c FROM {_LATEST_VALID_RESPONSES} WHERE endpoint = 'standings'
),
divisions AS (SELECT *, unnest({json_array_elements("c", "$.children")}) AS d FROM conferences),
entries AS (SELECT *, unnest({json_array_elements("d", "$.standings.entries")}) AS entry FROM divisions)
SELECT league, {_text("entry", "$.team.id")} AS team_id, {_text("entry", "$.team.abbreviation")} AS team_abbr,
    {_text("c", "$.name")} AS conference, {_text("d", "$.name")} AS division,
    coalesce({_extract_stat("wins")}, 0) AS wins, coalesce({_extract_stat("losses")}, 0) AS losses,
    coalesce({_extract_stat("ties")}, 0) AS ties,
    coalesce({_extract_stat("winPercent")}, 0) AS win_pct, coalesce({_extract_stat("pointsFor")}, 0) AS points_for,
    coalesce({_extract_stat("pointsAgainst")}, 0) AS points_against, {_extract_stat("streak")} AS streak, response_id, fetched_at
FROM entries
"""

API_STANDINGS_FLAT = (
    f"SELECT * EXCLUDE (response_id, fetched_at) FROM ({STANDINGS_SNAPSHOTS})"
)

_ROSTER_PLAYERS = f"""
WITH units AS (
    SELECT league, split_part(endpoint, '/', 2) AS team_id, unnest({json_array_elements("doc", "$.athletes")}) AS unit
    FROM {_LATEST_VALID_RESPONSES} WHERE regexp_full_match(endpoint, 'teams/[^/]+/roster')
)
SELECT league, team_id, {_text("p", "$.id")} AS player_id, coalesce({_text("p", "$.fullName")}, '') AS full_name,
    coalesce({_text("p", "$.position.abbreviation")}, '') AS position, coalesce({_text("p", "$.jersey")}, '') AS jersey,
    {typed("p", "$.age", "INT")} AS age, {typed("p", "$.experience.years", "INT")} AS experience,
    coalesce({_text("p", "$.college.name")}, '') AS college
FROM (SELECT league, team_id, unnest({json_array_elements("unit", "$.items")}) AS p FROM units)
"""

API_ROSTERS_FLAT = f"""
SELECT * FROM ({_ROSTER_PLAYERS}) QUALIFY bool_and(player_id IS NOT NULL) OVER (PARTITION BY league, team_id)
"""

API_STANDINGS_EXPORT_JOB = f"""
SELECT * EXCLUDE (team_abbr), points_for - points_against AS point_diff
FROM ({API_TEAMS_FLAT}) JOIN ({API_STANDINGS_FLAT}) USING (league, team_id)
"""

_TEAM_PLAYERS = f"""
SELECT r.*, abbreviation AS team_abbr, display_name, location, nickname
FROM ({API_ROSTERS_FLAT}) r JOIN ({API_TEAMS_FLAT}) USING (league, team_id)
"""

API_ROSTER_EXPORT_JOB = f"""
SELECT p.*, conference, division, wins, losses, win_pct
FROM ({_TEAM_PLAYERS}) p LEFT JOIN ({API_STANDINGS_FLAT}) USING (league, team_id)
"""

_ROSTER_REQUESTS = f"""(
    SELECT *, 'teams/' || team_id || '/roster' AS endpoint FROM ({API_TEAMS_FLAT}) WHERE team_id IS NOT NULL
)"""

ROSTER_FETCH = f"""
SELECT DISTINCT league, team_id, CASE WHEN outcome IS NULL THEN 404 ELSE status END AS status,
    coalesce(outcome, 'http_error') AS outcome, CASE WHEN outcome = 'ok' THEN length(body) END AS body_chars
FROM {_ROSTER_REQUESTS} LEFT JOIN {_LATEST_ATTEMPTS} USING (league, endpoint)
"""

ROSTER_SKIPPED_TEAMS = f"""
SELECT league, team_id, display_name, coalesce(outcome, 'never_requested') AS reason
FROM {_ROSTER_REQUESTS} ANTI JOIN {_LATEST_VALID_RESPONSES} USING (league, endpoint) LEFT JOIN {_LATEST_ATTEMPTS} USING (league, endpoint)
UNION
SELECT league, team_id, display_name, 'player_without_id'
FROM {_ROSTER_REQUESTS} JOIN ({_ROSTER_PLAYERS}) USING (league, team_id) WHERE player_id IS NULL
"""

STANDINGS_RANKINGS = f"""
SELECT league, team_id, display_name, conference, division,
    wins, losses, win_pct, points_for, points_against, point_diff,
    rank() OVER (PARTITION BY league ORDER BY win_pct DESC)::INT AS win_pct_rank,
    rank() OVER (PARTITION BY league ORDER BY point_diff DESC)::INT AS point_diff_rank,
    win_pct_rank <= 10 AS top_ten
FROM ({API_STANDINGS_EXPORT_JOB})
"""


def _rounded_mean(column: str, digits: int) -> str:
    scaled_sum = f"sum(round({column} * 1e9)::HUGEINT)"
    return f"{divide_half_even(scaled_sum, f'count({column}) * {10 ** (9 - digits)}')} / {10**digits}"


_STANDINGS_AGGREGATES = f"""
    count(display_name) AS teams, {_rounded_mean("wins", 2)} AS avg_wins, {_rounded_mean("losses", 2)} AS avg_losses,
    {_rounded_mean("win_pct", 2)} AS avg_win_pct, {_rounded_mean("points_for", 2)} AS avg_pts_for,
    {_rounded_mean("points_against", 2)} AS avg_pts_against
"""

CONFERENCE_DIVISION_MEANS = f"""
WITH teams AS MATERIALIZED (SELECT * FROM ({API_STANDINGS_EXPORT_JOB}) WHERE conference IS NOT NULL)
SELECT league, 'conference' AS level, conference, '' AS division, {_STANDINGS_AGGREGATES} FROM teams GROUP BY league, conference
UNION ALL
SELECT league, 'division', conference, division, {_STANDINGS_AGGREGATES}
FROM teams WHERE division IS NOT NULL GROUP BY league, conference, division
"""

ROSTER_TEAM_SUMMARY = f"""
SELECT league, display_name, count(*) AS roster_size,
    {_rounded_mean("age", 1)} AS avg_age, {_rounded_mean("experience", 1)} AS avg_experience
FROM ({_TEAM_PLAYERS}) WHERE display_name IS NOT NULL GROUP BY league, display_name
"""

ROSTER_POSITION_COUNTS = f"""
SELECT league, position, count(*) AS players,
    row_number() OVER (PARTITION BY league ORDER BY count(*) DESC, position)::INT AS place
FROM ({_TEAM_PLAYERS}) GROUP BY league, position
"""

EXPERIENCE_WIN_CORRELATION = f"""
WITH teams AS (
    SELECT league, win_pct, {_rounded_mean("age", 2)} AS avg_age, {_rounded_mean("experience", 2)} AS avg_exp
    FROM ({API_ROSTER_EXPORT_JOB}) WHERE display_name IS NOT NULL AND wins IS NOT NULL
    GROUP BY league, display_name, wins, win_pct
)
SELECT league, measure_a, measure_b, count(a + b) AS teams, round({pearson("a", "b")}, 3) AS correlation
FROM (
    SELECT league, unnest(['win_pct', 'win_pct', 'avg_age']) AS measure_a, unnest([win_pct, win_pct, avg_age]) AS a,
        unnest(['avg_age', 'avg_exp', 'avg_exp']) AS measure_b, unnest([avg_age, avg_exp, avg_exp]) AS b
    FROM teams
)
GROUP BY league, measure_a, measure_b
"""

_SQUADS = f"""(
    SELECT response_id, {_text("doc", "$.team")} AS team, {typed("doc", "$.season", "INT")} AS season,
        {json_array_elements("doc", "$.players")} AS players
    FROM {_VALID_RESPONSES} WHERE starts_with(endpoint, 'squads/')
)"""

SQUAD_PLAYERS_FLAT = f"""
WITH listed AS (SELECT *, unnest(range(len(players)))::INT AS player_no, unnest(players) AS p FROM {_SQUADS})
SELECT response_id, player_no, team, season, {_text("p", "$.name")} AS name, {_text("p", "$.position")} AS position,
    {typed("p", "$.age", "INT")} AS age,
    {", ".join(f"{typed('p', f'$.stats.{stat}', 'DOUBLE')} AS {stat}" for stat in ("ppg", "rpg", "apg", "per"))},
    len(stats)::INT AS stat_count,
    map_from_entries([
        (s.key, {typed("s.value", "$", "DOUBLE")}) FOR s IN stats IF s.key NOT IN ('ppg', 'rpg', 'apg', 'per')
    ]) AS other_stats
FROM (
    SELECT *, CASE WHEN json_type(p, '$.stats') = 'OBJECT'
        THEN map_entries((p -> '$.stats')::MAP(VARCHAR, JSON)) ELSE [] END AS stats
    FROM listed
)
"""

SQUAD_PLAYER_LISTS = f"""
SELECT response_id, s.team, count(player_no)::INT AS player_count,
    coalesce(list(name ORDER BY player_no) FILTER (ppg > 8 AND name IS NOT NULL), []) AS high_scorers,
    coalesce(list(name ORDER BY name) FILTER (position IN ('SG', 'PG') AND name IS NOT NULL), []) AS guards,
    first(name ORDER BY player_no) AS first_player, first(name ORDER BY player_no DESC) AS last_player,
    max(per) AS best_per, first(name ORDER BY per DESC, player_no) FILTER (per IS NOT NULL) AS best_per_player
FROM {_SQUADS} s LEFT JOIN ({SQUAD_PLAYERS_FLAT}) USING (response_id) GROUP BY response_id, s.team
"""

# Shadow the log with the latest attempt per league and endpoint, since the job only sees the responses it fetched.
API_LIVE_INGEST_JOB = f"""
WITH replies AS MATERIALIZED (SELECT * FROM api_responses QUALIFY {_IS_LATEST})
FROM (
    WITH api_responses AS (FROM replies),
    requests AS (
        SELECT league, unnest(['teams', 'standings', 'scoreboard']) AS endpoint FROM api_responses
        UNION SELECT league, endpoint FROM {_ROSTER_REQUESTS}
    ),
    events AS (
        SELECT league, endpoint, unnest({json_array_elements("doc", "$.events")}) FROM {_VALID_RESPONSES} WHERE endpoint = 'scoreboard'
    ),
    origins AS (
        SELECT league, 'teams' AS endpoint, 1 AS flat, 0 AS exported FROM ({API_TEAMS_FLAT})
        UNION ALL SELECT league, 'standings', 1, 0 FROM ({API_STANDINGS_FLAT})
        UNION ALL SELECT league, unnest(['teams', 'standings']), 0, 1 FROM ({API_STANDINGS_EXPORT_JOB})
        UNION ALL SELECT league, endpoint, 1, 1 FROM events
        UNION ALL SELECT league, 'teams/' || team_id || '/roster', 1, 0 FROM ({API_ROSTERS_FLAT})
        UNION ALL SELECT league, 'teams/' || team_id || '/roster', 0, 1
        FROM ({API_ROSTERS_FLAT}) JOIN ({API_TEAMS_FLAT}) USING (league, team_id)
    )
    SELECT league, endpoint, CASE WHEN a.outcome IS NULL THEN 404 ELSE a.status END AS status,
        coalesce(a.outcome, 'http_error') AS outcome,
        coalesce(sum(flat), 0)::BIGINT AS flat_rows, coalesce(sum(exported), 0)::BIGINT AS exported_rows
    FROM requests LEFT JOIN {_LATEST_ATTEMPTS} a USING (league, endpoint) LEFT JOIN origins USING (league, endpoint)
    GROUP BY ALL
)
"""


def _competitor_columns(side: str) -> str:
    competitors = json_array_elements("e", "$.competitions[0].competitors")
    competitor = f"list_filter({competitors}, lambda team: (team ->> '$.homeAway') = '{side}')[1]"
    score = f"try_cast(regexp_extract({_text(competitor, '$.score')}, '^[0-9]{{1,9}}$') AS INT)"
    return f"{_text(competitor, '$.id')} AS {side}_team_id, {score} AS {side}_score"


SCOREBOARD_SEASON_JOB = f"""
WITH events AS (
    SELECT *, unnest(list) AS e, unnest(range(len(list))) AS event_no
    FROM (SELECT *, {json_array_elements("doc", "$.events")} AS list FROM {_VALID_RESPONSES} WHERE endpoint = 'scoreboard')
),
games AS (
    SELECT league, {_text("e", "$.id")} AS event_id, response_id, {_competitor_columns("home")}, {_competitor_columns("away")},
        try_cast(regexp_extract({_text("e", "$.date")}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS game_day,
        coalesce({typed("e", "$.status.completed", "BOOLEAN", "'BOOLEAN'")}, false) AS completed,
        {typed("e", "$.competitions[0].attendance", "BIGINT")} AS attendance
    FROM events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league, event_id ORDER BY (fetched_at, response_id, event_no) DESC) = 1
),
names AS (SELECT league, team_id, min(display_name) AS name FROM ({API_TEAMS_FLAT}) GROUP BY ALL)
SELECT g.league, event_id, response_id, game_day, completed, attendance,
    home_team_id, h.name AS home_team, home_score, away_team_id, a.name AS away_team, away_score,
    CASE WHEN completed THEN ['away', 'tie', 'home'][2 + sign(home_score - away_score)] END AS result
FROM games g
LEFT JOIN names h ON h.league = g.league AND h.team_id = home_team_id
LEFT JOIN names a ON a.league = g.league AND a.team_id = away_team_id
"""
