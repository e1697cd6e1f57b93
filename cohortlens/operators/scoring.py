"""Normalisation and scoring for comparing entities: rates, scaling, weighted scores and value gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from cohortlens.functions.aggregates import stable_mean
from cohortlens.functions.literals import quoted
from cohortlens.functions.numeric import percent_of, row_mean, weighted_sum
from cohortlens.operators.reshape import attach_totals
from cohortlens.operators.rollup import summarise


def with_exposure_rates(
    df: DataFrame, amount_exprs: Mapping[str, str], exposure_col: str, per: int
) -> DataFrame:
    """Add each SQL expression as a rate per ``per`` units of exposure. The rate is 0 for zero or null exposure."""
    rate_exprs = (
        f"coalesce(try_divide({expr}, {quoted(exposure_col)}) * {per}, 0) AS {quoted(name)}"
        for name, expr in amount_exprs.items()
    )
    return df.selectExpr("*", *rate_exprs)


def invert_metric(df: DataFrame, metric: str, output_col: str) -> DataFrame:
    """Add ``output_col``, inverting a lower-is-better ``metric`` by subtracting it from its global maximum."""
    with_max_df = attach_totals(df, {"_highest": F.max(metric)})
    return with_max_df.withColumn(output_col, col("_highest") - col(metric)).drop(
        "_highest"
    )


def with_category_scores(
    percentiles: DataFrame, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a score column per category, averaging the row's non-null percentiles in that category."""
    return percentiles.withColumns(
        {name: row_mean(metrics) for name, metrics in categories.items()}
    )


def cohort_weighted_score(
    cohort_col: str, weights: Mapping[str, Mapping[str, float]]
) -> Column:
    """Return a weighted sum using cohort-specific columns and weights, or null for a cohort not in ``weights``."""
    return coalesce(
        *(
            when(col(cohort_col) == name, weighted_sum(terms))
            for name, terms in weights.items()
        )
    )


def with_value_gap(
    df: DataFrame, projected_col: str, current_col: str, gap_col: str, pct_col: str
) -> DataFrame:
    """Add the projected minus the current value, both as an amount and as a percentage of the current value."""
    return df.withColumn(gap_col, col(projected_col) - col(current_col)).withColumn(
        pct_col, percent_of(gap_col, current_col)
    )


def _melt(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str], value_col: str
) -> DataFrame:
    cast_df = df.selectExpr(
        *map(quoted, id_cols),
        *(f"double({name}) AS {name}" for name in map(quoted, metrics)),
    )
    return cast_df.unpivot(list(id_cols), list(metrics), "metric", value_col)


def minmax_scale(
    df: DataFrame, population: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot ``df`` by ``metric``, returning each ``raw_value`` and its min-max ``scaled_value`` from 0 to 100.

    The bounds come from the full ``population``, so filtering ``df`` does not change the scaling. The scaled
    value is null for a constant metric.
    """
    bounds_df = summarise(
        _melt(population, [], metrics, "value"),
        ["metric"],
        {"lowest": "min(value)", "span": "max(value) - min(value)"},
    )
    scaled_value = percent_of(F.expr("raw_value - lowest"), "span").alias(
        "scaled_value"
    )
    # Broadcast the bounds, which have only one row per metric.
    return (
        _melt(df, id_cols, metrics, "raw_value")
        .join(broadcast(bounds_df), "metric")
        .select(*id_cols, "metric", "raw_value", scaled_value)
    )


def with_average_row(
    df: DataFrame, member_col: str, label: str, metrics: Sequence[str]
) -> DataFrame:
    """Select ``metrics`` as doubles and append an ``is_average`` row of unweighted means, unless ``df`` is empty."""
    cast_exprs = [f"double({name}) AS {name}" for name in map(quoted, metrics)]
    members = df.selectExpr(member_col, "false AS is_average", *cast_exprs)
    relabelled_df = members.withColumns(
        {member_col: lit(label), "is_average": lit(True)}
    )
    average_df = summarise(
        relabelled_df,
        [member_col, "is_average"],
        {name: stable_mean(name) for name in metrics},
    )
    return members.unionByName(average_df)


def compare_to_average(members: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the output of :func:`with_average_row`, adding ``average_value`` and ``pct_of_average``."""
    id_cols = [name for name in members.columns if name not in metrics]
    # Broadcast the averages, which have only one row per metric.
    averages_df = broadcast(
        _melt(members.filter("is_average"), [], metrics, "average_value")
    )
    joined_df = _melt(members, id_cols, metrics, "raw_value").join(
        averages_df, "metric"
    )
    return joined_df.withColumn(
        "pct_of_average", percent_of("raw_value", "average_value")
    )
