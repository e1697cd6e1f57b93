import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, unix_seconds

from cohortlens.functions import aggregates, nested, numeric, periods, text, variant
from cohortlens.functions.literals import from_records, quoted, text_literal
from cohortlens.plans.valuation.deals import AGE_BANDS, OLDEST_FACTOR


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``v`` maps each key of ``cases`` to its value."""

    def assert_expression(data_type, expression, cases):
        rows = (
            spark.createDataFrame([(value,) for value in cases], f"v {data_type}")
            .select(expression)
            .collect()
        )
        assert [row[0] for row in rows] == list(cases.values())

    return assert_expression


def test_scale_round_rounds_half_to_even(check):
    cases = {
        1_250_000: 1.2,
        1_350_000: 1.4,
        1_250_001: 1.3,
        49_950_000: 50.0,
        -150_000: -0.2,
        None: None,
    }
    check("bigint", numeric.scale_round("v", 1_000_000, digits=1), cases)


def test_ratio_is_null_for_zero_denominator(check):
    check(
        "double",
        numeric.ratio(lit(1), "v", digits=2),
        {8.0: 0.12, 3.0: 0.33, 0.0: None, None: None},
    )


def test_variance_pct_rounds_once_and_never_overflows(check):
    cases = {
        "800": "0.13",
        "-800": "-0.13",
        "800.01": "0.12",
        "0.02": "5000.00",
        "0.01": None,
        "0": None,
    }
    decimal_cases = {
        Decimal(budget): percent and Decimal(percent)
        for budget, percent in cases.items()
    }
    check(
        "decimal(16,2)",
        numeric.variance_pct(lit(Decimal("1.00")), col("v")),
        decimal_cases,
    )


def test_log_amount_is_null_for_negative_amounts(check):
    check("double", numeric.log_amount(col("v")), {0.0: 0.0, -0.5: None, None: None})


def test_age_bands(check):
    cases = {
        20: 1.12,
        21: 1.06,
        23: 1.06,
        24: 1.0,
        29: 1.0,
        30: 0.9,
        32: 0.9,
        33: 0.78,
        None: 0.78,
    }
    check("bigint", numeric.band_factor(col("v"), AGE_BANDS, OLDEST_FACTOR), cases)


def test_row_mean_skips_nulls_and_weighted_sum_propagates_them(spark):
    df = from_records(
        spark, [(1, 4), (None, 4), (None, None)], "a double, `b.c` double"
    )
    result = df.select(
        numeric.row_mean(["a", "b.c"]), numeric.weighted_sum({"a": 2, "b.c": -0.5})
    ).collect()
    assert list(map(tuple, result)) == [(2.5, 0.0), (4.0, None), (None, None)]


def test_parses_integers_with_thousands_separators(check):
    cases = {
        " 1,250 ": 1250,
        "007": 7,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        "-5": None,
        "5\n": None,
        "٣": None,
    }
    check("string", text.parse_grouped_int("v"), cases)


def test_two_digit_years(check):
    check(
        "string",
        text.year_from_text("v"),
        {"3/9/71": 1971, "3/9/2011": 2011, "3/9/11": 1911, "3/9/": None},
    )
    check(
        "string",
        text.year_from_text("v", pivot=40),
        {"3/9/39": 2039, "3/9/40": 1940, "1999": 1999},
    )


def test_currency_labels(check):
    cases = {
        "1005000": "$1.01M",
        "-1250000": "$-1.25M",
        "999999": "$1000K",
        "2500": "$3K",
        "999.5": "$1000",
        "0": "$0",
    }
    decimal_cases = {Decimal(amount): label for amount, label in cases.items()}
    check(
        "decimal(20,2)",
        text.compact_currency(col("v"), "$", million_digits=2),
        decimal_cases,
    )
    check(
        "bigint",
        text.compact_currency(col("v"), "€", million_digits=1),
        {1_250_000: "€1.3M", None: None},
    )


def test_percent_labels(check):
    check(
        "decimal(9,5)",
        text.percent_label(col("v")),
        {Decimal("0.7065"): "70.7%", Decimal(0): "0.0%"},
    )


def test_period_boundaries_use_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    check(
        "timestamp",
        unix_seconds(periods.utc_hour_start("v")),
        {before_epoch: -3600, epoch: 0},
    )
    check(
        "timestamp",
        periods.utc_quarter_number("v"),
        {before_epoch: 1969 * 4 + 3, epoch: 1970 * 4, None: None},
    )


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (variant.string, ["7", None, None, None, None, None]),
        (variant.text, ["7", "7", "2.5", None, None, None]),
        (variant.integer, [None, 7, None, None, None, None]),
        (variant.number, [None, 7.0, 2.5, None, None, None]),
        (variant.json_text, ['"7"', "7", "2.5", "true", "[1]", None]),
        (variant.kind, ["string", "number", "number", "boolean", "array", "null"]),
    ],
)
def test_variant_accessors_return_null_on_type_mismatch(check, read, expected):
    documents = [
        f'{{"a": {value}}}' for value in ('"7"', "7", "2.5", "true", "[1]", "null")
    ]
    check("string", expr(read("parse_json(v)", "$.a")), dict(zip(documents, expected)))


def test_extracts_values_from_struct_arrays(spark):
    entries = [
        {"name": "a", "value": 9},
        {"name": None, "value": 5},
        {"name": "b", "value": 9},
        {"name": "a"},
    ]
    df = from_records(
        spark, [(entries,), ([],)], "v array<struct<name string, value int>>"
    )
    result_df = df.select(
        nested.filter_and_extract_field("v", lambda entry: entry["value"] > 1, "name"),
        nested.array_max_by(col("v"), "value")["name"],
        nested.last_named_value("v", "a"),
        nested.last_named_value("v", "b"),
    )
    assert list(map(tuple, result_df.collect())) == [
        (["a", "b"], "a", None, 9),
        ([], None, None, None),
    ]


def test_stable_aggregates_are_independent_of_summation_order(spark):
    values = [0.1, 0.2, 0.3, 0.7, 1e-6, 99.99] * 20
    permuted_rows = [
        (seed, value)
        for seed in range(20)
        for value in random.Random(seed).sample(values, len(values))
    ]
    measures = ("sum(v)", aggregates.stable_total("v"), aggregates.stable_mean("v"))
    aggregated_df = (
        from_records(spark, permuted_rows, "k int, v double")
        .groupBy("k")
        .agg(*map(expr, measures))
    )
    _, naive_sums, stable_totals, stable_means = map(set, zip(*aggregated_df.collect()))
    assert len(naive_sums) > 1
    assert stable_totals == {2025.80002}
    assert len(stable_means) == 1


def test_stable_aggregates_preserve_precision_beyond_six_decimals(spark):
    df = from_records(spark, [(1e-9,), (1 / 3,)], "v double")
    assert df.selectExpr(aggregates.stable_total("v")).first()[0] == pytest.approx(
        1e-9 + 1 / 3, rel=1e-15
    )


def test_stable_aggregates_handle_large_totals_and_values(spark):
    values = [8_000_000_000.000001, 7_123_456_789.1, 0.000003] * 30
    permuted_rows = [
        (seed, value)
        for seed in range(20)
        for value in random.Random(seed).sample(values, len(values))
    ]
    df = from_records(
        spark, [*permuted_rows, (-1, 1e303), (-1, 1.0)], "k int, v double"
    )
    aggregated_df = df.groupBy("k").agg(
        expr(aggregates.stable_total("v")), expr(aggregates.stable_mean("v"))
    )
    extreme_result, *permuted_results = (
        row[1:] for row in aggregated_df.orderBy("k").collect()
    )
    assert extreme_result == (1e303, 5e302)
    assert len(set(permuted_results)) == 1


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([2.675], 2.68),
        ([0.33, 0.34], 0.34),
        ([0.125], 0.12),
        ([1e30], 1e30),
        ([1e30, 8.025, -1e30], 2.68),
    ],
)
def test_rounded_mean_uses_decimal_representation(spark, values, mean):
    df = from_records(spark, [(value,) for value in [*values, None]], "v double")
    assert (
        df.selectExpr(aggregates.rounded_mean("v", digits=2, decimals=17)).first()[0]
        == mean
    )


def test_identifiers_and_string_literals_are_escaped(spark):
    special_chars = "it's a.b `c` \\n"
    row = (
        spark.range(1)
        .selectExpr(f"{text_literal(special_chars)} AS {quoted(special_chars)}")
        .first()
    )
    assert row.asDict() == {special_chars: special_chars}
