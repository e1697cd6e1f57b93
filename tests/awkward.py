"""Small edge-case tables with nulls, ties, duplicates, extreme values and wrongly typed JSON.

All data here, including the deliberately corrupted text, is synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from cohortlens.plans.operations.schema import FEEDS
from cohortlens.sources.schemas import SCHEMAS
from tests.support import add_row_ids, build_workbook

TEXTS = [
    "Alda",
    "alda",
    "Alda ",
    "Álda",
    "al da",
    "",
    'Ovane, "Jr"\\',
    "two\nlines",
    "cr\r\nlf",
    "東",
    "😀",
    "～",
    "Total",
]
INSTANTS = [
    datetime(2026, 3, 31, 22, 50, tzinfo=UTC) + timedelta(minutes=offset)
    for offset in (0, 5, 10, 69, 70, 200_000)
]
VALUES_BY_TYPE = {
    "string": [*TEXTS, "😀" * 10, "x" * 31, None],
    "bigint": [0, 0, 1, 1, 2, 3, 7, None],
    "int": [0, 1, 2, 31, 500, -4, None],
    "double": [
        0.0,
        -0.0,
        0.1,
        0.2,
        0.3,
        0.7,
        6.25,
        6.35,
        1 / 3,
        -2.5,
        math.nan,
        math.inf,
        None,
    ],
    "timestamp": [*INSTANTS, None],
    "decimal(7,2)": [
        *map(Decimal, ["0", "1.25", "7.01", "999.99", "1000", "-3.5"]),
        None,
    ],
    "decimal(10,2)": [
        *map(Decimal, ["18.5", "0.01", "999999.99", "99999999.99"]),
        None,
    ],
    "decimal(16,2)": [
        *map(Decimal, "0 1 200 200.01 -200 800 99999999.99 -99999999999999.99".split()),
        None,
    ],
}
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "7",
    "null",
    '{"cut": [1, ',
    "{} and more",
    "{}{}",
    "{'a': 1}",
    "<html>",
    " {}\n",
]
WRONG_TYPE_VALUES = [None, True, [], {}, [1], {"x": 1}, "text", 12, 2.5]


class RandomDataGenerator(random.Random):
    def rows(self, table, count, **choices):
        """Generate rows by sampling each column from ``choices``, falling back to ``VALUES_BY_TYPE``."""
        key_field, *fields = SCHEMAS[table]
        value_pools = {
            field.name: choices.get(field.name)
            or VALUES_BY_TYPE[field.dataType.simpleString()]
            for field in fields
        }
        rows = [
            {name: self.choice(pool) for name, pool in value_pools.items()}
            for _ in range(count)
        ]
        rows = add_row_ids(rows + rows[: count // 10], key_field.name)
        return self.sample(rows, len(rows))

    def feed(self, table, count, **choices):
        rows = self.rows(table, count, **choices)
        return rows + rows[: count // 5]

    def some(self, max_count, factory):
        return [factory() for _ in range(self.randint(0, max_count))]

    def damaged(self, value, corruption_rate=0.04):
        """Corrupt a JSON value by randomly dropping keys and substituting values of the wrong type."""
        if self.random() < corruption_rate:
            return self.choice(WRONG_TYPE_VALUES)
        if isinstance(value, dict):
            return {
                key: self.damaged(item, corruption_rate)
                for key, item in value.items()
                if self.random() >= corruption_rate
            }
        return (
            [self.damaged(item, corruption_rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def body(self, document, corruption_rate=0.04):
        if self.random() < 0.15:
            return self.choice(MALFORMED_BODIES)
        return json.dumps(
            self.damaged(document, corruption_rate), ensure_ascii=self.random() < 0.5
        )

    def texts(self, *names):
        return {name: self.choice(TEXTS) for name in names}


def _generate_api_responses(rng):
    team_ids = ["1", "2", 3, "03", "x y"]

    def make_team():
        text_fields = rng.texts(
            "abbreviation",
            "displayName",
            "shortDisplayName",
            "location",
            "name",
            "color",
        )
        return {
            "team": {
                "id": rng.choice([*team_ids, "9"]),
                **text_fields,
                "logos": rng.some(2, lambda: rng.texts("href")),
            }
        }

    def make_stat():
        name = rng.choice(
            [
                "wins",
                "losses",
                "ties",
                "winPercent",
                "pointsFor",
                "pointsAgainst",
                "streak",
                "Wins",
            ]
        )
        return {
            "name": name,
            "value": rng.choice([0, 1, 0.125, 0.335, 0.615, 2.675, -3]),
        }

    def make_division():
        entries = rng.some(
            4,
            lambda: {
                "team": {"id": rng.choice(team_ids)},
                "stats": rng.some(9, make_stat),
            },
        )
        return {"name": rng.choice(["North", ""]), "standings": {"entries": entries}}

    def make_athlete():
        details = {
            "position": {"abbreviation": rng.choice(["QB", "qb"])},
            "college": rng.texts("name"),
        }
        numeric_fields = {
            "jersey": "07",
            "age": rng.randint(20, 24),
            "experience": {"years": rng.randint(0, 3)},
        }
        return {
            "id": rng.choice(["007", 8]),
            **rng.texts("fullName"),
            **details,
            **numeric_fields,
        }

    def make_player():
        stat_names = rng.sample(["ppg", "rpg", "apg", "per", "PPG", "a.b"], 5)
        stats = {name: rng.choice([8, 8.5, 0.25]) for name in stat_names}
        return {
            **rng.texts("name"),
            "position": rng.choice(["SG", "PG", "sg", "C"]),
            "age": 30,
            "stats": stats,
        }

    def make_event():
        return {
            "id": "0042",
            **rng.texts("date", "name"),
            "status": rng.texts("note"),
            "competitions": [{"n": 1}],
        }

    payload_factories = {
        "teams": lambda: {
            "sports": [
                {
                    "leagues": [
                        {"teams": rng.some(12, make_team)},
                        {"teams": [make_team()]},
                    ]
                }
            ]
        },
        "standings": lambda: {
            "children": [
                {"name": name, "children": [make_division(), make_division()]}
                for name in "EW"
            ]
        },
        "scoreboard": lambda: {
            "events": rng.some(8, make_event),
            "week": rng.choice(WRONG_TYPE_VALUES),
        },
        "squads/12": lambda: {
            **rng.texts("team"),
            "season": 2025,
            "players": rng.some(7, make_player),
        },
    }
    for team_id in [*team_ids, "", "1/2"]:
        payload_factories[f"teams/{team_id}/roster"] = lambda: {
            "athletes": rng.some(2, lambda: {"items": rng.some(5, make_athlete)})
        }
    responses = [
        {
            "league": league,
            "endpoint": endpoint,
            "fetched_at": rng.choice(INSTANTS[:2]),
            "status": rng.choice([200, 200, 200, 200, 399, 400, None]),
            "body": rng.body(
                make_payload(),
                0.1 if endpoint.startswith("s") and endpoint != "standings" else 0.025,
            ),
        }
        for league in "aAbcdefghijklmno"
        for endpoint, make_payload in payload_factories.items()
        for _ in range(3)
    ]
    return add_row_ids(rng.sample(responses, len(responses)), "response_id")


def _generate_season_documents(rng):
    def make_sales(label_field):
        amounts = [0.1, 0.2, -0.3, 999.5, 1500, -2500, 1_005_000, -1_250_000.0]
        return rng.some(
            5,
            lambda: {
                "season": rng.randint(2023, 2026),
                **rng.texts(label_field),
                "revenue": rng.choice(amounts),
            },
        )

    def make_game():
        attendance = {
            "attendance": rng.randint(0, 900),
            "capacity_pct": rng.choice([0.7, 0.705, 0.7065, 1]),
        }
        return {
            "season": rng.randint(2023, 2025),
            **rng.texts("opponent"),
            **attendance,
        }

    def make_export():
        return {
            "raw": {
                "games": rng.some(12, make_game),
                "tickets": make_sales("tier"),
                "gameday": make_sales("category"),
            }
        }

    bodies = [rng.body(make_export()) for _ in range(40)] + MALFORMED_BODIES
    return add_row_ids(
        [{"school": rng.choice(TEXTS), "body": body} for body in bodies], "document_id"
    )


def _generate_workbooks(rng, contracts):
    def make_sheet(league):
        header = rng.sample(SCHEMAS["player_contracts"].names[2:], 10)
        rows = [
            [row[name] for name in header]
            for row in contracts
            if row["league"] == league
        ]
        return [
            header,
            *(
                ["n/a" if str(value) in ("nan", "inf") else value for value in row]
                for row in rows
            ),
        ]

    intact_sheet = make_sheet("b")
    drifted_sheet = make_sheet("a")
    contents = [
        ("b", build_workbook({"Notes & more": [], "Player_Contracts": intact_sheet})),
        (
            "a",
            build_workbook(
                {
                    "Player_Contracts": [
                        *drifted_sheet[:-3],
                        [],
                        drifted_sheet[1],
                        drifted_sheet[1],
                    ]
                }
            ),
        ),
        (
            "a",
            build_workbook(
                {
                    "Teams": [["city", "arena_capacity"], ["Alda", 900], [7, 0.5]],
                    "player_contracts": intact_sheet,
                }
            ),
        ),
        ("a", build_workbook({"Player_Contracts": intact_sheet})[:-40]),
        ("a", b""),
        ("z", None),
    ]
    workbooks = [
        {"league": league, "file_name": "x.xlsx", "content": content}
        for league, content in contents
    ]
    return add_row_ids(workbooks, "workbook_id")


def _generate_operations_tables(rng):
    invalid_targets = ["elsewhere", "fact_gate_entries"]
    target_tables = {
        feed: [spec.name for spec in specs] * 4 + invalid_targets
        for feed, specs in FEEDS.items()
    }
    members = rng.rows("ops_dimensions", 60, mart_table=target_tables["ops_dimensions"])

    def get_candidate_ids(dimension):
        return [
            row["member_id"] for row in members if row["mart_table"] == dimension
        ] + [1, 999, None]

    gate_ids = get_candidate_ids("dim_gate")
    for member in members:
        member["gate_id"] = rng.choice(gate_ids)
    foreign_keys = {
        f"{name}_id": get_candidate_ids(f"dim_{name}")
        for name in ("sponsor", "department", "vendor")
    }
    foreign_keys["tier_id"] = get_candidate_ids("dim_ticket_tier")
    return {
        "ops_dimensions": members,
        "gate_entries": rng.feed("gate_entries", 150, gate_id=gate_ids[1:]),
        "security_incidents": rng.feed(
            "security_incidents",
            200,
            gate_id=gate_ids[1:],
            incident_type=["Fall", "x" * 31, None],
        ),
        "ops_revenue": rng.feed(
            "ops_revenue",
            300,
            mart_table=target_tables["ops_revenue"],
            gate_id=gate_ids[1:],
            **foreign_keys,
        ),
        "ops_costs": rng.feed(
            "ops_costs", 300, mart_table=target_tables["ops_costs"], **foreign_keys
        ),
    }


def tables(seed=1):
    rng = RandomDataGenerator(seed)
    amounts = ["1,250", " 4,000,001 ", "0", "150", "110,000,001", ",1,,2"]
    amounts += ["9" * 18, "9" * 19, "-5", "1.5", "٣", "5\n", "", None]
    season_choices = {"league": ["a", "A", "b"], "season": [2024, 2025, 2025, None]}
    names = [text for text in TEXTS if "\r" not in text] + [None]
    positions = ["PG", "SG", "pg", "Total", None]
    contracts = rng.rows(
        "player_contracts",
        250,
        player_name=names,
        team_name=names,
        position=positions,
        **season_choices,
    )
    market_values = [
        0,
        -4_000_000,
        999,
        2_500,
        1_250_000,
        1_350_000,
        49_950_000,
        36_000_000,
        76_000_000,
        None,
    ]
    return {
        "appearances": rng.rows(
            "appearances",
            600,
            player_id=[f"p{number}" for number in range(120)]
            + ["hot"] * 60
            + TEXTS
            + [None],
            match_id=["m1", "m2", "m3", "M1", "", None],
            team=[f"t{number}" for number in range(30)]
            + ["big"] * 20
            + TEXTS
            + ["Tournament Average", None],
            position=["Goalkeeper", "Defender", "Midfielder", "Forward"] * 3
            + ["forward", "all", None, None],
            age=[20, 21, 23, 24, 29, 30, 32, 33, None],
            goals=[0, 0, 1, 6, None],
            minutes_played=[0, 0, 30, 45, 90, 90, None],
            market_value_eur=market_values,
            received_at=INSTANTS,
        ),
        "broadcasts": rng.rows(
            "broadcasts",
            400,
            competition=["Cup", "cup", "Bowl"],
            game_date=[
                "3/9/71",
                "3/9/11",
                "3/9/2011",
                "1/ 2012 ",
                "2013",
                "1/1/100",
                "1981-02-03",
                "3/9/",
                None,
            ],
            network=["ABC", "abc", "A/B", "", None],
            cost_per_30s_ad=amounts[:6] * 3 + amounts[7:],
            average_viewers=amounts[:6] * 3 + amounts,
        ),
        "team_seasons": rng.rows("team_seasons", 80, **season_choices),
        "player_contracts": contracts,
        "league_workbooks": _generate_workbooks(rng, contracts),
        "api_responses": _generate_api_responses(rng),
        "season_documents": _generate_season_documents(rng),
        **_generate_operations_tables(rng),
    }
