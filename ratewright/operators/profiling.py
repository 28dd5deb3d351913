"""Data profiling: table shape, null counts and column cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from ratewright.functions.aggregates import sketch_merge_key
from ratewright.functions.columns import named, quoted
from ratewright.operators.levels import unpivot_dimensions
from ratewright.sources.scratch import small_table

PREVIEW_ROWS = 5

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def preview(rows: DataFrame, size: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `size` arbitrary rows. They are not sorted, since that would require a full table scan."""
    return rows.limit(size)


def null_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null count and the table's shape, computed in a single scan."""
    columns = rows.columns
    non_null_counts = ", ".join(f"count({quoted(name)})" for name in columns)
    counts_df = rows.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts}) AS filled"
    )
    per_column_df = counts_df.select(
        "*", posexplode(lit(columns)).alias("index", "column_name")
    )
    return per_column_df.selectExpr(
        "column_name",
        "row_count",
        f"{len(columns)} AS column_count",
        "row_count - filled[index] AS null_count",
    )


def distinct_profile(rows: DataFrame) -> DataFrame:
    """Return each column's approximate distinct count, with exact flags for at least two and at least three values.

    At low cardinality the sketch counts distinct hashes, so an estimate of three guarantees three values.
    Columns with a lower estimate are recounted exactly, which is cheap because they have so few values.
    """
    sketches = [
        expr(
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS}) AS {name}"
        )
        for name in map(quoted, rows.columns)
    ]
    merged = [
        hll_sketch_estimate(hll_union_agg(named(name))).alias(name)
        for name in rows.columns
    ]
    estimates = (
        rows.withColumn("_batch", sketch_merge_key())
        .groupBy("_batch")
        .agg(*sketches)
        .agg(*merged)
        .first()
        .asDict()
    )
    recount_cols = [name for name, estimate in estimates.items() if 0 < estimate < 3]
    accepted_estimates = [
        (name, estimate)
        for name, estimate in estimates.items()
        if name not in recount_cols
    ]
    profile_df = small_table(
        rows.sparkSession,
        accepted_estimates,
        "column_name string, distinct_estimate bigint",
    )
    if recount_cols:
        # Adding 0 normalizes -0.0 to 0.0; they are equal as numbers but differ when cast to strings.
        float_cols = [
            name
            for name, dtype in rows.dtypes
            if name in recount_cols and dtype in ("float", "double")
        ]
        values_df = unpivot_dimensions(
            rows.withColumns({name: named(name) + 0 for name in float_cols}),
            recount_cols,
        )
        profile_df = profile_df.union(values_df.distinct().groupBy("dimension").count())
    return profile_df.selectExpr(
        "*",
        "distinct_estimate >= 2 AS has_two_values",
        "distinct_estimate >= 3 AS has_three_values",
    )


def has_distinct_values(rows: DataFrame, column: str, min_count: int) -> bool:
    """Check for at least `min_count` distinct non-null values without a full shuffle. `min_count` should be small."""
    df = rows.select(named(column)).dropna()
    return (
        len(set(df.take(100 * min_count))) >= min_count
        or len(df.distinct().take(min_count)) == min_count
    )
