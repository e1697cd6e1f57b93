"""Tests for reading JSON tables in any layout, checked against Python's parser. Data and corruption are synthetic."""

import gzip
import json
import random

import pytest

from cohortlens.sources.json_records import read_records
from cohortlens.sources.tables import input_problems, read_table
from tests.support import get_physical_plan

TEXT_FRAGMENTS = [
    "",
    " ",
    "é漢🙂",
    "{",
    "}",
    "},{",
    "[",
    "]",
    '"',
    "\\",
    '\\"',
    "\n",
    "\u2028",
    "null",
]

JSON_SERIALIZERS = {
    "indented": lambda rows: json.dumps(rows, indent=2, ensure_ascii=False),
    "one_line": json.dumps,
    "by_line": lambda rows: "\r\n".join(map(json.dumps, rows)) + "\r\n\r\n",
    "listed_by_line": lambda rows: "\ufeff[\n"
    + ",\n".join(map(json.dumps, rows))
    + "\n]\n",
    "unlisted": lambda rows: "\n".join(json.dumps(row, indent=1) for row in rows),
    "shared_lines": lambda rows: "[ "
    + ", ".join(json.dumps(row, indent=1) for row in rows)
    + " ]",
}


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})


def finals(seed, count):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5))) for _ in range(count)
    ]
    return [
        {"game": text, "attendance": n, "more": [{text: {}}] * (n % 3)}
        for n, text in enumerate(texts)
    ]


def test_all_layouts_preserve_records_and_order_across_splits(spark, tmp_path):
    rows_by_layout = {name: finals(name, 50) for name in sorted(JSON_SERIALIZERS)}
    rows_by_layout["indented"][20]["more"] = [{"spans": ["several", "splits"]}] * 60
    for name, rows in rows_by_layout.items():
        (tmp_path / f"{name}.json").write_bytes(JSON_SERIALIZERS[name](rows).encode())
    (tmp_path / "void.json").write_text("[\n]\n")
    (tmp_path / "zipped.json.gz").write_bytes(
        gzip.compress(JSON_SERIALIZERS["indented"](finals(0, 5)).encode())
    )
    expected = [row for rows in rows_by_layout.values() for row in rows] + finals(0, 5)

    records = sorted(read_records(spark, str(tmp_path)).collect())
    assert [json.loads(row.text) for row in records] == expected
    assert (
        len({row.split for row in records if row.file.endswith("shared_lines.json")})
        > 2
    )
    df = read_table(spark, {"broadcasts": tmp_path}, "broadcasts").select(
        "row_id", "game", "attendance"
    )
    assert sorted(df.collect()) == [
        (n, row["game"], row["attendance"]) for n, row in enumerate(expected, start=1)
    ]


def test_reports_corrupt_records_and_keeps_valid_ones(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"game": "I", "attendance": "full"}\n{"game": "cut\n{"game": "II", "venue": 1}\n'
    )
    payload = json.dumps(
        [{"game": "III"}, None, {"game": "IV"}, {"game": "lost", "more": ["x"] * 400}],
        indent=2,
    )
    (tmp_path / "b.json").write_text(payload[:-20])
    source = {"broadcasts": tmp_path}

    df = read_table(spark, source, "broadcasts").select("row_id", "game", "attendance")
    assert sorted(df.collect()) == [
        (1, "I", None),
        (2, "II", None),
        (3, "III", None),
        (4, "IV", None),
    ]
    problems = {
        row[1:3]: row[3:]
        for row in input_problems(spark, source, "broadcasts").collect()
    }
    assert problems.pop(("unreadable_records", None))[0] == 3
    assert problems.pop(("unreadable_cells", "attendance")) == (1, "full")
    assert problems.pop(("unknown_column", "venue")) == (None, None)
    missing_columns = "competition game_date winning_team network cost_per_30s_ad average_viewers tv_rating".split()
    assert set(problems) == {("absent_column", name) for name in missing_columns}


def test_json_lines_preserve_row_ids_without_shuffle(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"row_id": 9, "game": "I"}\n{"row_id": 4, "game": "II", "tv_rating": NaN}\n'
    )
    df = read_table(spark, {"broadcasts": tmp_path}, "broadcasts").select(
        "row_id", "game"
    )
    assert "Exchange" not in get_physical_plan(df)
    assert sorted(df.collect()) == [(4, "II"), (9, "I")]
