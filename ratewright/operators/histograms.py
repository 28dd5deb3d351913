"""Histograms and density curves of finite values, using one scan for the range and one for the counts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from ratewright.functions.columns import finite_or_null

CURVE_POINTS = 200

# Values are binned into cells 1/128 of a bandwidth wide and replaced by their mean, and the kernel is truncated
# at ten bandwidths. The combined error is less than 0.1% of the peak density.
_CELLS_PER_BANDWIDTH = 128
_KERNEL_RADIUS = 10


def histograms(df: DataFrame, bins: Mapping[str, int], count_col: str) -> DataFrame:
    """Compute an equal-width histogram over each column's own range, as (measure, bin, bin_start, count).

    The last bin includes the maximum. Empty bins are included, but a column with no values produces no rows.
    """
    return _count_by_bin(df, bins, ()).selectExpr(
        "measure", "bin", "bin_start", f"count AS {count_col}"
    )


def grouped_histogram(
    df: DataFrame,
    value_col: str,
    bins: int,
    group_col: str,
    count_col: str,
    with_density: bool = False,
) -> DataFrame:
    """Compute a histogram of `value_col` per group using shared bins. Each group's density integrates to 1."""
    binned_df = _count_by_bin(
        df.dropna(subset=[group_col, value_col]), {value_col: bins}, [group_col]
    )
    density_exprs = ["count / total / width AS density"] if with_density else []
    return binned_df.selectExpr(
        group_col, "bin", "bin_start", f"count AS {count_col}", *density_exprs
    )


def density_curves(
    df: DataFrame, measures: Sequence[str], num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute Gaussian kernel density estimates using Scott's bandwidth rule, as (measure, point, x, density).

    Measures with fewer than two distinct values are skipped.
    """
    df = df.select(*[finite_or_null(name).alias(name) for name in measures])
    summaries = df.selectExpr(
        *[
            f"struct(count({name}), double(min({name})), double(max({name})), stddev_samp({name}))"
            for name in measures
        ]
    ).collect()[0]
    curves = []
    for name, (count, low, high, stddev) in zip(measures, summaries, strict=True):
        if count and low < high:
            grid = f"{low!r}D AS low, {(high - low) / (num_points - 1)!r}D AS step"
            kernel = f"{stddev * count**-0.2!r}D AS bandwidth, {count}L AS size"
            curves.append((name, f"struct('{name}' AS measure, {grid}, {kernel})"))
    if not curves:
        return df.limit(0).selectExpr(
            "'' AS measure", "0 AS point", "0D AS x", "0D AS density"
        )
    values = ", ".join(f"double({name})" for name, _ in curves)
    curve = f"array({', '.join(params for _, params in curves)})[index]"
    cells_df = (
        df.selectExpr(f"posexplode(array({values})) AS (index, value)")
        .filter("value IS NOT NULL")
        .groupBy(
            "index",
            expr(
                f"floor((value - {curve}.low) / {curve}.bandwidth * {_CELLS_PER_BANDWIDTH})"
            ),
        )
        .agg(F.count("*").alias("weight"), avg("value").alias("centre"))
        .selectExpr(f"{curve} AS curve", "weight", "centre")
    )
    first = f"int(greatest(0, floor((centre - {_KERNEL_RADIUS} * curve.bandwidth - curve.low) / curve.step)))"
    last = f"int(least({num_points - 1}, ceil((centre + {_KERNEL_RADIUS} * curve.bandwidth - curve.low) / curve.step)))"
    height = "weight * exp(-0.5D * pow((curve.low + point * curve.step - centre) / curve.bandwidth, 2))"
    support_df = cells_df.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS point"
    )
    sums_df = support_df.groupBy("curve", "point").agg(expr(f"sum({height}) AS height"))
    return _fill_empty_bins(
        sums_df, ["curve"], "point", "height", str(num_points)
    ).selectExpr(
        "curve.measure",
        "point",
        "curve.low + point * curve.step AS x",
        f"height / (curve.size * curve.bandwidth * {math.sqrt(2 * math.pi)!r}D) AS density",
    )


def _count_by_bin(
    df: DataFrame, bins: Mapping[str, int], by: Sequence[str]
) -> DataFrame:
    df = df.select(*by, *[finite_or_null(name).alias(name) for name in bins])
    ranges = df.selectExpr(
        *[f"struct(double(min({name})), double(max({name})))" for name in bins]
    ).collect()[0]
    bin_exprs, scales = [], []
    for (name, num_bins), (low, high) in zip(bins.items(), ranges, strict=True):
        if low == high:
            low, high = (low or 0) - 0.5, (high or 0) + 0.5
        bin_index = f"least({num_bins - 1}, floor({num_bins} * ({name} - {low!r}D) / {high - low!r}D))"
        bin_exprs.append(f"IF({name} IS NULL, NULL, int({bin_index}))")
        scales.append(
            f"struct('{name}' AS measure, {num_bins} AS bins, {low!r}D AS low, {high - low!r}D AS span)"
        )
    counts_df = (
        df.selectExpr(*by, f"posexplode(array({', '.join(bin_exprs)})) AS (index, bin)")
        .filter("bin IS NOT NULL")
        .groupBy(*by, "index", "bin")
        .count()
        .withColumn("scale", expr(f"array({', '.join(scales)})[index]"))
    )
    return _fill_empty_bins(
        counts_df, [*by, "scale"], "bin", "count", "scale.bins"
    ).selectExpr(
        "*",
        "scale.measure",
        "scale.low + bin * scale.span / scale.bins AS bin_start",
        "scale.span / scale.bins AS width",
    )


def _fill_empty_bins(
    df: DataFrame, by: Sequence[str], bin_col: str, value_col: str, num_bins_expr: str
) -> DataFrame:
    """Return every 0-based bin of each group with the group's `total`, setting `value_col` to 0 for missing bins."""
    bin_map_df = df.groupBy(*by).agg(
        expr(
            f"map_from_entries(collect_list(struct({bin_col}, {value_col}))) AS filled"
        ),
        F.sum(value_col).alias("total"),
    )
    dense_df = bin_map_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins_expr} - 1)) AS {bin_col}"
    )
    return dense_df.selectExpr(
        *by,
        bin_col,
        f"coalesce(try_element_at(filled, {bin_col}), 0) AS {value_col}",
        "total",
    )
