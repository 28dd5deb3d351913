"""Lookup joins and the integrity checks that prevent them from dropping or duplicating rows."""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from ratewright.errors import IntegrityError
from ratewright.functions.columns import named, quoted, get_unused_column_name
from ratewright.session import get_shuffle_partitions
from ratewright.sources.scratch import materialize

# A key is skewed (hot) if its rows alone would fill this fraction of an average shuffle partition.
HOT_FILL = 0.25
SAMPLED_SHARE = 0.01

# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 32

# A hash table of a million keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 8 * 2**20

# Maps each skewed key to its fraction of all rows.
KeyFractions = Mapping[object, float]


def find_skewed_keys(rows: DataFrame, parents: DataFrame, key: str) -> KeyFractions:
    """Return the keys in `rows` that would skew a join with `parents`. Empty if Spark broadcasts `parents`."""
    return {} if _is_small(parents) else frequent_keys(rows, key)


@lru_cache(maxsize=4)
def frequent_keys(rows: DataFrame, key: str) -> KeyFractions:
    """Estimate the skewed keys, including null, from a sample. Returns at most 1 / HOT_FILL keys per task.

    The estimate affects only how work is distributed, never the results.
    """
    max_keys = math.ceil(get_shuffle_partitions(rows.sparkSession) / HOT_FILL)
    is_total = grouping("key").alias("is_total")
    sample_df = rows.select(col(key).alias("key")).sample(SAMPLED_SHARE, seed=0)
    counts_df = (
        sample_df.rollup("key")
        .agg(count("*").alias("size"), is_total)
        .filter("size > 1")
    )
    largest = counts_df.orderBy(desc("is_total"), desc("size")).take(1 + max_keys)
    return {
        row.key: row.size / largest[0].size
        for row in largest[1:]
        if row.size * max_keys >= largest[0].size
    }


def _salt_count(key: str, hot: KeyFractions, num_partitions: int) -> Column:
    """Return a salt count proportional to each key's frequency, which bounds the total replication of parent rows."""
    tiers = defaultdict(list)
    for value, fraction in hot.items():
        tiers[
            2 ** math.ceil(math.log2(1 + fraction * num_partitions * _SALTS_PER_TASK))
        ].append(value)
    return coalesce(
        *[
            when(col(key).isin(*values), num_salts)
            for num_salts, values in tiers.items()
        ],
        lit(1),
    )


def _size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_broadcastable(rows: DataFrame) -> bool:
    return _size_in_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _is_small(df: DataFrame) -> bool:
    """Check whether a stored table's file size and row count allow a broadcast. Assumes at least one byte per row."""
    if not _is_broadcastable(df):
        return False
    return _size_in_bytes(df) <= MAX_BROADCAST_KEYS or df.count() <= MAX_BROADCAST_KEYS


def shuffle_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a large stored table, so that it is not collected to the driver for broadcast.

    Spark estimates size from the compressed columns in use, and would broadcast millions of rows that compress well.
    """
    return df if _is_small(df) else df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast `df` if it fits the size limit. Meant for tables with so few keys that each would skew a shuffle."""
    return broadcast(df) if _size_in_bytes(df) <= MAX_BROADCAST_BYTES else df


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "left",
    hot: KeyFractions | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Join `rows` many-to-one to `parents` on `key`, adding only the columns that `rows` does not already have.

    Rows whose key (possibly null) is in `hot` are salted by their first column, and the matching parents
    are replicated for every salt. Milder skew is left to Spark's adaptive skew join. Set `has_copies` if the
    first column has duplicates: the salt then includes the source partition ID, which prevents filter pushdown.
    """
    left_cols = rows.columns
    added_cols = [name for name in parents.columns if name not in left_cols]
    parents, join_keys = parents.select(key, *added_cols), [key]
    if hot:
        num_salts = _salt_count(key, hot, get_shuffle_partitions(rows.sparkSession))
        row_hash = F.hash(named(left_cols[0]), *[spark_partition_id()] * has_copies)
        salt = when(isnull(key), row_hash).otherwise(pmod(row_hash, num_salts))
        all_salts = explode(sequence(lit(0), num_salts - 1))
        name = get_unused_column_name(rows, "_salt")
        rows, parents, join_keys = (
            rows.withColumn(name, salt),
            parents.withColumn(name, all_salts),
            [key, name],
        )
    return rows.join(parents, join_keys, how).select(
        *map(quoted, left_cols + added_cols)
    )


def join_parents(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Inner join the stored table `rows` to `parents`, salting any skewed keys."""
    return lookup(
        rows,
        parents,
        key,
        "inner",
        find_skewed_keys(rows, parents, key),
        has_copies=True,
    )


def prefilter_by_keys(large_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter `large_df` to the keys in `batch_df` with a broadcast semi join, to avoid shuffling all of it later.

    Returns `large_df` unchanged if it is broadcastable, or if the stored `batch_df` has too many keys to broadcast.
    """
    if _is_broadcastable(large_df) or batch_df.count() > MAX_BROADCAST_KEYS:
        return large_df
    return materialize(large_df.join(broadcast(batch_df.select(key)), key, "left_semi"))


def union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def count_orphans(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return a single row whose `violations` column counts the rows with a null or unmatched key.

    The parent keys are never broadcast. Spark estimates a column's size from its share of the compressed files, which
    can be a hundredth of the size of the hash table that the driver would have to build.
    """
    key_counts_df = rows.groupBy(key).count()
    parent_keys_df = parents.select(key).hint("merge")
    return key_counts_df.join(parent_keys_df, key, "left_anti").selectExpr(
        "coalesce(sum(count), 0) AS violations"
    )


def count_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return a single row whose `violations` column counts duplicates, excluding the first row of each key."""
    return (
        rows.groupBy(key)
        .count()
        .selectExpr("coalesce(sum(count - 1), 0) AS violations")
    )


def require_parents(rows: DataFrame, parents: DataFrame, key: str) -> None:
    orphan_count = count_orphans(rows, parents, key).collect()[0].violations
    if orphan_count:
        raise IntegrityError(f"{orphan_count} rows have a {key} that matches nothing.")


def require_unique(tables: Mapping[str, DataFrame]) -> None:
    """Raise on duplicate non-null keys, which would fan out a lookup. `tables` maps each key column to its table."""
    checks = [
        count_duplicates(df.filter(isnotnull(key)), key).withColumn("key", lit(key))
        for key, df in tables.items()
    ]
    failed_checks = union_all(*checks).filter("violations > 0").collect()
    if failed_checks:
        details = ", ".join(
            f"{check.key} in {check.violations} rows" for check in failed_checks
        )
        raise IntegrityError(f"Keys that must be unique repeat: {details}.")
