"""Distribution statistics for numeric columns: summaries, quartiles, skewness, histograms and densities.

Results identify the source column in ``column_name``. Input must not contain NaN or infinite values. Broadcast
DataFrames have only one row per source column or per bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortlens.execution import ensure_parallelism
from cohortlens.functions.aggregates import quantile_sketch
from cohortlens.functions.literals import from_records, name_at, quoted
from cohortlens.operators.ranking import running_total
from cohortlens.operators.reshape import melt_slots
from cohortlens.operators.rollup import Measures, summarise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# This sketch size gives a rank error of at most 0.04% with 99% confidence.
QUARTILE_SKETCH_SIZE = 8000

# The density grid extends this many bandwidths beyond the min and max. Densities below the floor are reported as 0.
DENSITY_MARGIN = 3
DENSITY_FLOOR = 1e-100

_BIN_SCHEMA = (
    "slot int, column_name string, bin int, lower_edge double, upper_edge double"
)


def _melt_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return melt_slots(df, columns).filter("value IS NOT NULL")


def _summarise_by_column(
    values_df: DataFrame, columns: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate by slot. A column with no values still gets a row, with a ``value_count`` of 0."""
    names_df = from_records(
        values_df.sparkSession, enumerate(columns), "slot int, column_name string"
    )
    summary_df = broadcast(summarise(values_df, ["slot"], measures))
    return (
        names_df.join(summary_df, "slot", "left")
        .drop("slot")
        .fillna(0, ["value_count"])
    )


def _interpolated_quantile(probability: float) -> str:
    position = f"({probability}D * (weight_total - 1))"
    lower, upper = (
        f"max(IF(weight_before <= {round_fn}{position}, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor{position})"


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles in one scan.

    Spark's ``percentile`` collects all distinct values of a column in one task. To avoid that, this counts each
    distinct value, ranks the values in range slices, and selects those at each quartile's position.
    """
    counts_df = summarise(
        _melt_non_null_values(df, columns), ["slot", "value"], {"n": "count(*)"}
    )
    ranked_df = running_total(counts_df, ["slot"], ["value"], "n")
    mean_sql = "IF(min(value) = max(value), min(value), sum(value * n) / sum(n))"
    means_df = summarise(ranked_df, ["slot"], {"centre": mean_sql})
    return _summarise_by_column(
        ranked_df.join(broadcast(means_df), "slot"),
        columns,
        {
            "value_count": "sum(n)",
            "mean": "max(centre)",
            "std": "sqrt(try_divide(sum(n * pow(value - centre, 2)), sum(n) - 1))",
            "min_value": "min(value)",
            **{
                name: _interpolated_quantile(probability)
                for name, probability in QUARTILES.items()
            },
            "max_value": "max(value)",
        },
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = QUARTILE_SKETCH_SIZE
) -> DataFrame:
    """Compute exact counts and approximate quartiles, which are always observed values. Only sketches are shuffled."""
    count_sql = "kll_sketch_get_n_double(sketch)"
    quartile_exprs = (
        f"IF({count_sql} > 0, kll_sketch_get_quantile_double(sketch, {probability}D), NULL) AS {name}"
        for name, probability in QUARTILES.items()
    )
    return (
        summarise(
            df, [], {name: quantile_sketch(name, sketch_size) for name in columns}
        )
        .unpivot([], None, "column_name", "sketch")
        .selectExpr("column_name", f"{count_sql} AS value_count", *quartile_exprs)
    )


def skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute bias-adjusted sample skewness: null for fewer than three values, and 0 for a constant column."""
    skewness_sql = """CASE WHEN count(*) < 3 THEN NULL WHEN min(value) = max(value) THEN 0
        ELSE skewness(value) * sqrt(count(*) * (count(*) - 1D)) / (count(*) - 2) END"""
    return _summarise_by_column(
        _melt_non_null_values(df, columns),
        columns,
        {"value_count": "count(*)", "skewness": skewness_sql},
    )


def _bin_number(column: str, low: float | None, high: float | None, bins: int) -> str:
    name = quoted(column)
    if low == high:
        return f"nvl2({name}, 1, NULL)"
    if isinstance(low, int):
        bin_index = f"(CAST({name} AS decimal(20,0)) - {low}) * {bins} DIV {high - low}"
    else:
        # Round first so that floating-point error cannot push a value on a bin edge into the wrong bin.
        bin_index = f"floor(rint(({name} - {float(low)!r}D) * {bins} / {float(high - low)!r}D * 1e11) / 1e11)"
    return f"nvl2({name}, least(int({bin_index}) + 1, {bins}), NULL)"


def histogram(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins. Scans ``df`` twice.

    Every bin but the last excludes its upper edge. Integers are binned with exact arithmetic. A constant
    column has one bin, and a column with no values has none.
    """
    bounds = summarise(
        df,
        [],
        {name: f"struct(min({quoted(name)}), max({quoted(name)}))" for name in columns},
    ).first()
    bin_records = []
    for slot, (name, (low, high)) in enumerate(zip(columns, bounds)):
        if low is not None:
            num_bins = 1 if low == high else bins
            edges = [
                float(low + (high - low) * i / num_bins) for i in range(num_bins)
            ] + [float(high)]
            bin_records += [
                (slot, name, i + 1, edges[i], edges[i + 1]) for i in range(num_bins)
            ]

    bin_numbers_sql = ", ".join(
        _bin_number(name, *min_max, bins) for name, min_max in zip(columns, bounds)
    )
    binned_df = df.selectExpr(f"posexplode(array({bin_numbers_sql})) AS (slot, bin)")
    counts_df = summarise(binned_df, ["slot", "bin"], {"value_count": "count(*)"})
    return (
        from_records(df.sparkSession, bin_records, _BIN_SCHEMA)
        .join(broadcast(counts_df), ["slot", "bin"], "left")
        .selectExpr(
            "column_name",
            "bin",
            "lower_edge",
            "upper_edge",
            "coalesce(value_count, 0) AS value_count",
        )
    )


def density(df: DataFrame, columns: Sequence[str], points: int) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth at evenly spaced ``points``. Scans ``df`` twice.

    A column with fewer than two distinct values produces no rows.
    """
    stats_df = summarise(
        _melt_non_null_values(df, columns),
        ["slot"],
        {
            "low": "min(value)",
            "high": "max(value)",
            "bandwidth": "stddev_samp(value) * pow(count(*), -0.2D)",
        },
    )
    grids_df = stats_df.filter("low < high").selectExpr(
        "slot",
        "bandwidth",
        f"low - {DENSITY_MARGIN} * bandwidth AS origin",
        f"(high - low + {2 * DENSITY_MARGIN} * bandwidth) / {points - 1} AS step",
    )
    contributions_df = (
        _melt_non_null_values(ensure_parallelism(df), columns)
        .join(broadcast(grids_df), "slot")
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr("slot", "point", "value", "bandwidth", "origin + point * step AS x")
    )
    kernel = (
        "exp(-0.5D * pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    )
    density_df = summarise(
        contributions_df,
        ["slot", "point"],
        {"x": "max(x)", "bandwidth": "max(bandwidth)", "density": f"avg({kernel})"},
    )
    thresholded = expr(f"IF(density < {DENSITY_FLOOR}, 0, density) AS density")
    return density_df.select(
        name_at(columns, "slot").alias("column_name"),
        "point",
        "x",
        "bandwidth",
        thresholded,
    )
