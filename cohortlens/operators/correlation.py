"""Pairwise correlations and linear trends between columns.

Each column pair uses the rows where both values are non-null. Spark's built-in ``corr`` fails on a constant column,
and one aggregate per pair would not compile for hundreds of pairs. Instead, each row is exploded by column pair and
partially aggregated map-side, so only one small aggregation buffer per pair and partition is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, inline, struct, try_divide

from cohortlens.functions.literals import nested_literal, name_at, quoted
from cohortlens.functions.numeric import by_magnitude
from cohortlens.operators.ranking import top_k, top_k_per_group
from cohortlens.operators.reshape import double_array_sql, union_all
from cohortlens.operators.rollup import summarise

Pair = tuple[str, str]

# Merging partial moments can give a constant column a tiny non-zero variance, so detect constants with min and max.
_MOMENTS = {
    "n": "count(x)",
    "min_x": "min(x)",
    "max_x": "max(x)",
    "mean_x": "avg(x)",
    "mean_y": "avg(y)",
    "sxx": "IF(min(x) < max(x), var_pop(x) * count(x), 0)",
    "syy": "IF(min(y) < max(y), var_pop(y) * count(x), 0)",
    "sxy": "IF(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y) * count(x), 0)",
}


def compute_pair_statistics(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Compute correlation and regression statistics per group and (``x_name``, ``y_name``) pair.

    Each row contains the count ``n``, the min and max of x, both means, the centred sums ``sxx``, ``syy`` and ``sxy``,
    Pearson's ``correlation``, and the ``slope``, ``intercept`` and ``r2`` of the least-squares line of y on x.
    Statistics that are undefined for a constant column are null. Without ``by``, every pair gets a row even if the
    input is empty.
    """
    column_indices = {
        name: index for index, name in enumerate(dict.fromkeys(chain(*pairs)))
    }
    pair_indices = [
        {"pair": pair, "i": column_indices[x], "j": column_indices[y]}
        for pair, (x, y) in enumerate(pairs)
    ]
    group_keys = [quoted(name) for name in by]

    rows = df.selectExpr(*group_keys, f"{double_array_sql(column_indices)} AS _row")
    if not by:
        rows = union_all([rows, df.sparkSession.range(1, numPartitions=1).select()])
    observations = rows.select(
        "*",
        inline(nested_literal(pair_indices, "array<struct<pair int, i int, j int>>")),
    ).selectExpr(
        *group_keys,
        "pair",
        "nvl2(_row[j], _row[i], NULL) AS x",
        "nvl2(_row[i], _row[j], NULL) AS y",
    )
    return (
        summarise(observations, [*by, "pair"], _MOMENTS)
        .withColumns(
            {
                "x_name": name_at((x for x, _ in pairs), "pair"),
                "y_name": name_at((y for _, y in pairs), "pair"),
                "slope": try_divide("sxy", "sxx"),
                "_r": expr("try_divide(sxy, sqrt(sxx) * sqrt(syy))"),
            }
        )
        .withColumn(
            "correlation", expr("IF(abs(_r) > 1 OR x_name = y_name, sign(_r), _r)")
        )
        .selectExpr(
            "* EXCEPT (pair, _r)",
            "mean_y - slope * mean_x AS intercept",
            "correlation * correlation AS r2",
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``correlation`` for each ordered (``measure_a``, ``measure_b``) pair, mirroring one triangle."""
    upper_triangle = compute_pair_statistics(
        df, list(combinations_with_replacement(columns, 2))
    )
    return upper_triangle.selectExpr(
        "explode(array_distinct(array(array(x_name, y_name), array(y_name, x_name)))) AS cell",
        "n",
        "correlation",
    ).selectExpr("cell[0] AS measure_a", "cell[1] AS measure_b", "n", "correlation")


def compute_target_correlations(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``feature``'s correlation with ``target`` and its rank (``place``) by absolute correlation."""
    correlations = compute_pair_statistics(
        df, [(feature, target) for feature in features], by
    )
    sort_keys = [by_magnitude("correlation"), "x_name"]
    k = len(features)
    ranked = (
        top_k_per_group(correlations, by, sort_keys, k)
        if by
        else top_k(correlations, sort_keys, k)
    )
    return ranked.selectExpr(
        *by, "x_name AS feature", "n", "correlation", "int(place) AS place"
    )


def redundant_pairs(
    df: DataFrame, ranked_features: Sequence[str], threshold: float
) -> DataFrame:
    """Return feature pairs whose absolute correlation exceeds ``threshold``. ``feature_a`` is the higher ranked."""
    ranking = nested_literal(list(ranked_features), "array<string>")
    return (
        compute_pair_statistics(df, list(combinations(ranked_features, 2)))
        .filter(F.abs("correlation") > threshold)
        .select(
            expr("x_name AS feature_a"),
            expr("y_name AS feature_b"),
            array_position(ranking, col("x_name")).cast("int").alias("place_a"),
            array_position(ranking, col("y_name")).cast("int").alias("place_b"),
            expr("round(correlation, 3) AS correlation"),
        )
    )


def with_trend(df: DataFrame, x: str, y: str, fitted: str, residual: str) -> DataFrame:
    """Fit a linear regression of ``y`` on ``x`` over the whole table, and add fitted value and residual columns."""
    coefficients = compute_pair_statistics(df, [(x, y)]).select(
        struct("slope", "intercept")
    )
    return (
        df.withColumn("_line", coefficients.scalar())
        .withColumn(fitted, expr(f"_line.intercept + _line.slope * {quoted(x)}"))
        .withColumn(residual, col(y) - col(fitted))
        .drop("_line")
    )
