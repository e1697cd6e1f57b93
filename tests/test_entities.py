"""Test the two-level rollup against a pure Python reference implementation."""

import random
from fractions import Fraction
from itertools import combinations, product

import pytest

from cohortlens.functions.aggregates import first_by, stable_mean, total
from cohortlens.functions.literals import from_records
from cohortlens.operators.entities import Rollup
from cohortlens.operators.rollup import summarise
from tests.support import assert_same_rows, get_physical_plan

EVENTS_SCHEMA = "at bigint, who string, name string, club string, price bigint, goals int, mark double"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed events with a third on one hot key. Every value column varies within entities and has nulls."""
    rng = random.Random(7)
    choice = rng.choice
    return [
        (
            event_time,
            choice(
                [
                    "hot",
                    choice([None, "", *map(str, range(150))]),
                    str(rng.randrange(150)),
                ]
            ),
            *(choice([None, "", "a", "B"]) for _ in range(2)),
            *(choice([None, None, 0, 1, 2]) for _ in range(2)),
            choice([None, 0.1, 0.2, 0.7]),
        )
        for event_time in rng.sample(range(-500, 500), 600)
    ]


def get_non_null_values(rows, entity_id, col_name):
    col_index = [column.split()[0] for column in EVENTS_SCHEMA.split(",")].index(
        col_name
    )
    return [
        row[col_index]
        for row in sorted(rows)
        if row[1] == entity_id and row[col_index] is not None
    ]


@pytest.mark.parametrize("steady", [[], ["club"], ["name", "club", "price"]])
def test_measures_match_python_reference_for_any_slowly_changing_columns(
    spark, scattered, rows, steady
):
    rollup = Rollup(
        from_records(spark, rows, EVENTS_SCHEMA).repartition(5), "who", "at", steady
    )
    first_value_cols = [*steady[:2], "price"]
    measures = {
        **rollup.firsts(first_value_cols),
        "goals": total("goals", rollup),
        "mean_goals": rollup.mean("goals"),
        "mark": stable_mean("mark", rollup),
        **{f"{name}s": rollup.count_distinct(name) for name in ("name", "price")},
    }

    def mean(values):
        return (
            float(sum(Fraction(str(value)) for value in values) / len(values))
            if values
            else None
        )

    expected = [
        {"who": entity_id}
        | {
            name: next(iter(get_non_null_values(rows, entity_id, name)), None)
            for name in first_value_cols
        }
        | {"goals": sum(get_non_null_values(rows, entity_id, "goals"))}
        | {
            "mean_goals": mean(get_non_null_values(rows, entity_id, "goals")),
            "mark": mean(get_non_null_values(rows, entity_id, "mark")),
        }
        | {
            f"{name}s": len(set(get_non_null_values(rows, entity_id, name)))
            for name in ("name", "price")
        }
        for entity_id in {row[1] for row in rows} - {None}
    ]
    assert_same_rows(rollup.table(measures), expected, tolerance=1e-15)


def test_packed_sort_key_preserves_tuple_order_at_boundary_values(spark):
    sort_keys = list(
        product([1 - 10**18, -1, 0, 10**18 - 2, 10**18 - 1], [-(2**63), 0, 2**63 - 1])
    )
    index_pairs = list(combinations(range(len(sort_keys)), 2))
    records = [
        (pair_id, index, *sort_keys[index])
        for pair_id, pair in enumerate(index_pairs)
        for index in pair
    ]
    df = from_records(
        spark, records, "contest int, entry int, major bigint, minor bigint"
    )
    result_df = summarise(
        df, ["contest"], {"entry": first_by("entry", "major", "minor")}
    )
    assert dict(result_df.collect()) == dict(enumerate(map(min, index_pairs)))


def test_measures_share_partial_aggregates(spark, rows):
    rollup = Rollup(
        from_records(spark, rows, EVENTS_SCHEMA), "who", "at", ["name", "club"]
    )
    per_goal_expr = f"try_divide({rollup.sum('mark')}, {rollup.sum('goals')})"
    plan = get_physical_plan(
        rollup.table(
            {
                **rollup.firsts(["name", "club"]),
                "goals": rollup.sum("goals"),
                "r": per_goal_expr,
            }
        )
    )
    assert (plan.count("partial_sum(goals"), plan.count("partial_min(at")) == (1, 1)


def test_first_rejects_string_column_that_requires_sorting_events(spark):
    with pytest.raises(ValueError, match="steady"):
        Rollup(from_records(spark, [], EVENTS_SCHEMA), "who", "at", ["club"]).first(
            "name"
        )
