"""Mix data sources to target weights using systematic sampling (Madow, 1949).

Within each source, documents are assigned consecutive intervals whose lengths are their expected copy counts. The
intervals are shifted by a single random offset, and a document is sampled once for each integer in its interval. Its
copy count is therefore the floor or the ceiling of the expected value. Because documents are sorted by size, the
sampled word count of a source differs from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ratewright.errors import SettingsError
from ratewright.functions.columns import named, uniform
from ratewright.llm.columns import WORD, empty_if_null
from ratewright.operators.joins import broadcast_if_small, frequent_keys, lookup
from ratewright.operators.ordering import with_row_number
from ratewright.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Documents with the same source and size are hashed into this many buckets, so no single task has to sum them all.
NUM_BUCKETS = 4096


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source in `weights`. Unlisted and null sources get `default`."""
    mapping = create_map(
        *[
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(mapping, "source"), lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [asc_nulls_last("source")], "rank")
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


def with_size(documents: DataFrame) -> DataFrame:
    """Add a `size` column with the word count, or 0 for null text."""
    return documents.withColumn(
        "size", regexp_count(empty_if_null("text"), lit(WORD)).cast("bigint")
    )


def compute_source_targets(
    sized_docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Split `budget` times the corpus size across sources by weight, returning (source, source_size, target).

    Each target is capped at `max_epochs` times its source's size. The excess is redistributed among the other sources
    until none exceeds its cap; if all are capped, the remaining budget is unused. Null is treated as a regular source.
    """
    if budget < 0 or max_epochs <= 0:
        raise SettingsError(
            "The budget must not be negative, and max_epochs must be positive."
        )
    sources = materialize(
        weighting(sized_docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source", "source_size", least(cap, weight * scale).alias("target")
            )
        scale = next_scale


def with_copy_counts(
    sized_docs: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Add `source_size`, `target` and the sampled number of `copies` to rows of (doc_id, source, size).

    Each row gets its own count, including duplicates and rows with a null ID. Rows with no words are never sampled.
    The result is deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    # Build a null-safe join key: unlike `source`, it is never null and so always matches.
    stratum = empty_if_null(concat(lit("="), "source")).alias("stratum")
    rows = sized_docs.select(
        pmod(xxhash64(lit(seed), "doc_id"), lit(NUM_BUCKETS)).alias("lot"),
        stratum,
        "size",
        struct(
            *map(named, sized_docs.drop("source_size", "target", "copies").columns)
        ).alias("row"),
    )
    stratum_targets = materialize(targets.select(stratum, "source_size", "target"))
    target_lookup = broadcast_if_small(stratum_targets)
    hot_keys = (
        frequent_keys(rows, "stratum") if target_lookup is stratum_targets else None
    )
    # Decimal addition is exact, so adjacent intervals agree on their boundary no matter which task computes it.
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        "decimal(18, 12)"
    )
    rows = lookup(rows, target_lookup, "stratum", "inner", hot_keys).withColumn(
        "expected", sampling_rate
    )
    bucket_keys = ["stratum", "size", "lot"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        "row.doc_id", xxhash64(col("row").cast("string"))
    )
    random_offset = _to_decimal(uniform(seed, "stratum"))
    start = _to_decimal(
        col("before") + _exclusive_prefix_sum("expected", bucket_window) + random_offset
    )
    intervals = rows.join(_compute_bucket_offsets(rows), bucket_keys).withColumn(
        "start", start
    )
    num_sample_points = floor(col("start") + col("expected")) - floor("start")
    copies = when(col("size") > 0, num_sample_points).otherwise(0).cast("int")
    return intervals.select("row.*", "source_size", "target", copies.alias("copies"))


def _compute_bucket_offsets(rows: DataFrame) -> DataFrame:
    """Return the prefix sum of expected copies at the start of each bucket (`lot`).

    Each window partition holds only the bucket totals for one size, or the size totals for one source.
    """
    buckets = rows.groupBy("stratum", "size", "lot").agg(
        _to_decimal(F.sum("expected")).alias("expected")
    )
    size_totals = buckets.groupBy("stratum", "size").agg(
        _to_decimal(F.sum("expected")).alias("expected")
    )
    size_offset = _exclusive_prefix_sum(
        "expected", Window.partitionBy("stratum").orderBy("size")
    )
    bucket_offset = _exclusive_prefix_sum(
        "expected", Window.partitionBy("stratum", "size").orderBy("lot")
    )
    buckets = buckets.join(
        size_totals.select("stratum", "size", size_offset.alias("smaller")),
        ["stratum", "size"],
    )
    return buckets.select(
        "stratum",
        "size",
        "lot",
        _to_decimal(col("smaller") + bucket_offset).alias("before"),
    )


def _exclusive_prefix_sum(column_name: str, window: Window) -> Column:
    return _to_decimal(
        coalesce(
            F.sum(column_name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )
    )


def _to_decimal(value: Column) -> Column:
    """Cast to a decimal that fits 10 ** 18 copies and allows a few additions before Spark reduces the scale."""
    return value.cast("decimal(30, 12)")


def mix(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: one row per sampled copy of a document, with its `size` and a 1-based `copy` index.

    Input columns with the same names as those added by `with_copy_counts` are dropped.
    """
    sized_docs = with_size(documents.drop("copy"))
    sampled = with_copy_counts(
        sized_docs,
        compute_source_targets(sized_docs, weighting, budget, max_epochs),
        seed,
    ).filter("copies > 0")
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies"))).drop(
        "source_size", "target", "copies"
    )
