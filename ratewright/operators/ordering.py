"""Distributed global ranks and running counts.

An unpartitioned window would sort all rows in a single task. Instead, rows are range-partitioned into
slices that are ranked in parallel, and each slice is offset by the row count of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    dense_rank,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
)

from ratewright.functions.columns import named, quoted, uniform
from ratewright.session import get_shuffle_partitions
from ratewright.sources.scratch import materialize, small_table

# `monotonically_increasing_id` stores the partition ID above its lower 33 bits.
_COUNTER_BITS = 33

# Slices are hash-partitioned, so several are needed per task to balance the load. Their boundaries come from a sample.
SLICES_PER_TASK = 8
SAMPLE_PER_SLICE = 16
MAX_SLICES = 65_536

# Maximum number of copies of a row that one task generates.
COPIES_PER_TASK = 10_000

# Groups below this size never justify a separate distributed sort.
MIN_HOT_GROUP = 10_000


def array_literal_sql(values: Sequence[float], kind: str) -> str:
    """Build SQL for a constant array, encoded as one string so that thousands of values do not slow the planner."""
    return f"CAST(split('{','.join(map(repr, values))}', ',') AS ARRAY<{kind}>)"


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 0-based row number sorted by `order`, which should uniquely identify each row."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    indexed_df = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = f"CAST(shiftright({name}, {_COUNTER_BITS}) AS INT)"
    sizes = dict(indexed_df.groupBy(expr(partition_id)).count().collect())
    offsets = array_literal_sql(
        [0, *accumulate(sizes.get(index, 0) for index in range(num_partitions))],
        "BIGINT",
    )
    return indexed_df.withColumn(
        name, expr(f"{offsets}[{partition_id}] + {name} % {2**_COUNTER_BITS}")
    )


def with_number_in_group(
    df: DataFrame, key: str, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Deduplicate rows and add a 0-based row number per `key`, sorted by `order`. Rows with a null key get null.

    Skewed groups, which are larger than an average shuffle partition, are ranked with a distributed sort.
    There cannot be more such groups than partitions, which bounds the data collected and broadcast.
    """
    spark = df.sparkSession
    skew_threshold = max(MIN_HOT_GROUP, df.count() // get_shuffle_partitions(spark))
    keyed_df = df.filter(isnotnull(key))
    skewed_keys_df = (
        keyed_df.groupBy(key).count().filter(col("count") > skew_threshold).select(key)
    )
    skewed_keys = skewed_keys_df.collect()
    result_df = (
        df.filter(isnull(key)).distinct().withColumn(name, lit(None).cast("bigint"))
    )
    if skewed_keys:
        skewed_keys_df = broadcast(
            small_table(spark, skewed_keys, skewed_keys_df.schema)
        )
        numbered_df = with_row_number(
            keyed_df.join(skewed_keys_df, key, "left_semi").distinct(),
            [key, *order],
            name,
        )
        offsets_df = numbered_df.groupBy(key).agg(F.min(name).alias("_start"))
        rebased_df = numbered_df.join(broadcast(offsets_df), key).withColumn(
            name, expr(f"{name} - _start")
        )
        result_df = result_df.unionByName(rebased_df.drop("_start"))
        keyed_df = keyed_df.join(skewed_keys_df, key, "left_anti")
    # Duplicates share a dense rank and a partition, so deduplicating afterwards avoids a second shuffle.
    rank = dense_rank().over(Window.partitionBy(key).orderBy(*order))
    return result_df.unionByName(
        keyed_df.withColumn(name, (rank - 1).cast("bigint")).distinct()
    )


def running_counts(
    df: DataFrame, column: str, counts: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute running counts of each condition in `counts`, per `by` group and distinct non-null value of `column`.

    `<name>` counts the matching rows with that value, `<name>_below` those with a smaller value,
    and `<name>_total` all matching rows in the group. Ties are aggregated before the shuffle.
    """
    df = df.filter(isnotnull(column))
    num_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    fraction = min(1.0, SAMPLE_PER_SLICE * num_slices / max(df.count(), 1))
    sample = (
        df.selectExpr(f"double({column}) + 0").sample(fraction, seed=0).toArrow()[0]
    )
    boundaries = np.sort(sample.to_numpy())[::SAMPLE_PER_SLICE].tolist()
    splits = sorted({-float("inf"), 0.0, *boundaries, float("inf")})
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_slice")
    # Adding 0 normalizes -0.0 to 0.0; the bucketizer would otherwise treat them as different values.
    sliced_df = bucketizer.transform(
        df.withColumn("_value", expr(f"double({column}) + 0"))
    )
    return _cumulative_counts(
        sliced_df.withColumn("_slice", expr("int(_slice)")),
        len(splits),
        [column],
        counts,
        by,
    )


def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Add a surrogate key from 0 to n - 1 that depends only on the data, not on its partitioning or order."""
    columns = df.columns
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sliced_df = df.withColumn("_draw", uniform(0, *columns)).withColumn(
        "_slice", expr(f"int(_draw * {num_slices})")
    )
    counts_df = _cumulative_counts(
        sliced_df, num_slices, ["_draw", *columns], {"_copies": lit(True)}
    )
    expanded_df = repeat_rows(counts_df, "_copies", "_copy")
    return expanded_df.selectExpr(
        f"_copies_below + _copy - 1 AS {name}", *map(quoted, columns)
    )


def repeat_rows(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row `count_col` times, with a 1-based copy index in `name`. Large counts are split across tasks."""
    low_count_df = df.filter(f"{count_col} BETWEEN 1 AND {COPIES_PER_TASK}")
    high_count_df = df.filter(f"{count_col} > {COPIES_PER_TASK}")
    chunks_df = high_count_df.withColumn(
        "_first", expr(f"explode(sequence(1, {count_col}, {COPIES_PER_TASK}))")
    )
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *map(named, chunks_df.columns)
    )
    chunk_indices = (
        f"sequence(_first, _first + least({COPIES_PER_TASK - 1}, {count_col} - _first))"
    )
    return low_count_df.withColumn(
        name, expr(f"explode(sequence(1, {count_col}))")
    ).union(
        chunks_df.withColumn(name, expr(f"explode({chunk_indices})")).drop("_first")
    )


def _cumulative_counts(
    df: DataFrame,
    num_slices: int,
    order: Sequence[str],
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    count_exprs = [
        count_if(condition).alias(name) for name, condition in counts.items()
    ]
    order = [named(name) for name in order]
    slices_df = df.groupBy(*by, "_slice").agg(*count_exprs)
    values_df = df.groupBy(*by, "_slice", *order).agg(*count_exprs)
    if by:
        window = Window.partitionBy(*by)
        for name in counts:
            offset = F.sum(name).over(window.orderBy("_slice")) - col(name)
            slices_df = slices_df.withColumns(
                {f"{name}_below": offset, f"{name}_total": F.sum(name).over(window)}
            )
        values_df = values_df.join(slices_df.drop(*counts), [*by, "_slice"])
    else:
        sizes = {row["_slice"]: row for row in slices_df.collect()}
        for name in counts:
            offsets = [
                0,
                *accumulate(
                    sizes[index][name] if index in sizes else 0
                    for index in range(num_slices)
                ),
            ]
            offset = expr(f"{array_literal_sql(offsets, 'BIGINT')}[_slice]")
            values_df = values_df.withColumns(
                {f"{name}_below": offset, f"{name}_total": expr(f"{offsets[-1]}L")}
            )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    below = {
        f"{name}_below": F.sum(name).over(running_window)
        + expr(f"{name}_below - {name}")
        for name in counts
    }
    return values_df.withColumns(below).drop("_slice")
