"""Quantiles and rank thresholds without sorting or shuffling the table.

Spark's exact `percentile` holds every distinct value in one task. This module instead uses a bounded
sample to find a bracket: lower and upper bounds around the target rank. A final scan counts the rows
below the bracket and collects only the values strictly inside it to get the exact result. Oversized
brackets are resampled first. Values equal to a bound are only counted, so heavily skewed values add no cost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    expr,
    first,
    rand,
    stddev_samp,
    when,
)

from ratewright.functions.aggregates import sketch_merge_key
from ratewright.functions.columns import named, quoted
from ratewright.operators.ordering import with_row_number
from ratewright.sources.scratch import materialize, small_table

# Approximate cap on the values a task collects per position, and a much lower cap for collecting a column unsampled.
MAX_GATHERED = 1_000_000
MAX_UNSAMPLED = 10_000

# Bracket margin around the target rank in the sample, in standard deviations. The probability of
# missing the rank is below one in ten billion, and the final scan raises an error if it happens.
MARGIN_DEVIATIONS = 7

# A KLL sketch of this size has a rank error below 0.04% at 99% confidence, and almost never reaches 0.1%.
SKETCH_SIZE = 8192

MAX_BROADCAST_GROUPS = 10_000

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Position:
    """A position in the sorted non-null values of `column`.

    `index` is a SQL expression for a zero-based, possibly fractional index, where `{n}` is the non-null count.
    """

    column: str
    index: str


def quantile(column: str, probability: float) -> Position:
    return Position(column, f"({{n}} - 1) * {float(probability)!r}D")


def quartiles(column: str, prefix: str = "") -> dict[str, Position]:
    return {
        prefix + name: quantile(column, probability)
        for name, probability in QUARTILES.items()
    }


def exact_quantiles(
    df: DataFrame,
    positions: Mapping[str, Position],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per non-null group of `by`, with the linearly interpolated value at each named position.

    The aggregates in `also` are computed in the same scan. `df` is scanned three times, or more if very large.
    """
    bounds_df = _bounding_values(df, positions, by, also)
    return bounds_df.withColumns(
        {
            name: expr(
                "{0}.lower + ({0}.upper - {0}.lower) * {0}.fraction".format(
                    quoted(name)
                )
            )
            for name in positions
        }
    )


def approximate_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's exact non-null count (`size`) and approximate `quantiles`, within 0.1% rank error."""
    batches = (
        df.select(*by, column)
        .dropna()
        .withColumn("_batch", sketch_merge_key())
        .groupBy(*by, "_batch")
    )
    sketches_df = batches.agg(
        F.count("*").alias("size"),
        expr(f"kll_sketch_agg_double(double({column}), {SKETCH_SIZE}) AS sketch"),
    )
    merged_df = sketches_df.groupBy(*by).agg(
        expr("coalesce(sum(size), 0) AS size"),
        expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) AS sketch"),
    )
    quantiles_sql = f"kll_sketch_get_quantile_double(sketch, array({', '.join(f'{p!r}D' for p in probabilities)}))"
    return merged_df.selectExpr(
        *by, "size", f"IF(size > 0, {quantiles_sql}, NULL) AS quantiles"
    )


def rank_at_least(
    df: DataFrame, positions: Sequence[Position], tiebreak_col: str
) -> list[Column]:
    """Return a predicate per position that matches rows ranked at or after it, breaking ties by `tiebreak_col`.

    This reduces splitting a table by rank to a comparison with literals. The index must be an
    integer, and the predicate is null wherever the position's column is null.
    """
    preceding = {
        f"cut_{i}": Position(pos.column, f"({pos.index}) - 1")
        for i, pos in enumerate(positions)
    }
    cutoffs = _bounding_values(df, preceding).collect()[0]
    conditions = []
    for position, cutoff in zip(positions, cutoffs, strict=True):
        value = named(position.column).cast("double")
        rank = cutoff["rank"] + 1
        if rank <= 0 or rank >= cutoff["size"]:
            conditions.append(when(value.isNotNull(), rank <= 0))
        elif cutoff["lower"] < cutoff["upper"]:
            conditions.append(value >= cutoff["upper"])
        else:
            first_key = _tiebreak_key_at_rank(
                df, value, cutoff["upper"], tiebreak_col, rank
            )
            conditions.append(
                (value > cutoff["upper"])
                | ((value == cutoff["upper"]) & (col(tiebreak_col) >= first_key))
            )
    return conditions


def _tiebreak_key_at_rank(
    df: DataFrame, value: Column, tied_value: float, key: str, rank: int
):
    """Return the key of the row at `rank`, which is one of several rows sharing `tied_value`."""
    num_below, num_tied = df.agg(
        count_if(value < tied_value), count_if(value == tied_value)
    ).collect()[0]
    tied_df = df.filter(value == tied_value).select(key)
    if num_tied <= MAX_GATHERED:
        return tied_df.orderBy(key).offset(rank - num_below).first()[key]
    return (
        with_row_number(tied_df, [key], "_rank")
        .filter(col("_rank") == rank - num_below)
        .collect()[0][key]
    )


def box_statistics(
    df: DataFrame, column: str, count_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers within 1.5 * IQR, and the outlier count."""
    df = df.select(*by, named(column).cast("double").alias("_value")).dropna()
    df = _GroupConstants(exact_quantiles(df, quartiles("_value"), by), by).added_to(df)
    within_fences = "_value BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)"
    return df.groupBy(*by).agg(
        F.count("*").alias(count_name),
        *[first(name).alias(name) for name in QUARTILES],
        expr(f"min(_value) FILTER (WHERE {within_fences}) AS whisker_low"),
        expr(f"max(_value) FILTER (WHERE {within_fences}) AS whisker_high"),
        expr(f"count_if(NOT {within_fences}) AS outliers"),
    )


def describe(
    df: DataFrame, column: str, prefix: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return one row with `also`, then the count, mean, sample stddev, min, exact quartiles and max of `column`."""
    agg_funcs = {
        "count": F.count,
        "mean": avg,
        "std": stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    aggregates = [
        agg_func(column).alias(prefix + name) for name, agg_func in agg_funcs.items()
    ]
    summary_df = exact_quantiles(
        df, quartiles(column, prefix), also=[*also, *aggregates]
    )
    stat_cols = [
        prefix + name for name in ("count", "mean", "std", "min", *QUARTILES, "max")
    ]
    return summary_df.select(
        *[name for name in summary_df.columns if name not in stat_cols], *stat_cols
    )


class _QuantileBracket:
    """Builds the aggregate expressions that iteratively narrow the bounds around one position.

    The column `name` holds struct(low, high, size), where size estimates the number of values between the bounds.
    """

    def __init__(self, name: str, position: Position):
        self.name = name
        self._value = value = f"double({quoted(position.column)})"
        self._count = f"count({value})"
        self._index = f"({position.index.format(n=self._count)})"
        self._is_inside = f"{value} > {name}.low AND {value} < {name}.high"
        self._rank_inside = f"(floor({self._index}) - count_if({value} <= {name}.low))"
        self._low = f"first({name}.low)"
        self._high = f"first({name}.high)"

    def opened(self) -> Column:
        return expr(
            f"named_struct('low', double('-inf'), 'high', double('inf'), 'size', double({self._count}))"
        )

    def sampled_share(self) -> Column:
        """Return the fraction that samples about size^(2/3) values, leaving about as many in the next bracket."""
        size = f"greatest({self.name}.size, 1)"
        return expr(
            f"least({MAX_GATHERED}, 4 * pow({size}, 2 / 3)) / {size} AS {self.name}_share"
        )

    def narrowed(self) -> Column:
        is_sampled = f"_draw < {self.name}_share AND {self._is_inside}"
        collected = f"collect_list(IF({is_sampled}, {self._value}, NULL))"
        sample = f"sort_array({collected})"
        sample_size = f"size({collected})"
        num_inside = f"count_if({self._is_inside})"
        sample_rank = f"{self._rank_inside} / greatest({num_inside}, 1) * {sample_size}"
        margin = f"({MARGIN_DEVIATIONS} * sqrt({sample_size}) / 2 + 2)"
        low = f"least({sample_rank} - {margin}, {sample_size} - 1)"
        high = f"greatest({sample_rank} + {margin}, 0)"
        return expr(
            f"""named_struct(
            'low', coalesce(get({sample}, try_cast(floor({low}) AS INT)), {self._low}),
            'high', coalesce(get({sample}, try_cast(ceil({high}) AS INT)), {self._high}),
            'size', {num_inside} * least(1D, 2 * {margin} / greatest({sample_size}, 1)))"""
        )

    def resolved(self) -> Column:
        def value_at(rank: str) -> str:
            sorted_values = (
                f"sort_array(collect_list(IF({self._is_inside}, {self._value}, NULL)))"
            )
            value_or_high = (
                f"coalesce(get({sorted_values}, try_cast({rank} AS INT)), {self._high})"
            )
            return f"IF({self._count} = 0, NULL, IF({rank} < 0, {self._low}, {value_or_high}))"

        rank = f"floor({self._index})"
        contains_rank = f"""count_if({self._value} < {self.name}.low) <= greatest({rank}, 0)
            AND count_if({self._value} <= {self.name}.high) >= least({rank} + 2, {self._count})"""
        bounds_struct = f"""named_struct(
            'size', {self._count}, 'rank', {rank}, 'fraction', {self._index} - {rank},
            'lower', {value_at(self._rank_inside)},
            'upper', {value_at(f"{self._rank_inside} + int({rank} + 1 < {self._count})")})"""
        return expr(
            f"IF({contains_rank}, {bounds_struct}, raise_error('A quantile left its bracket; did the table change?'))"
        )


def _bounding_values(
    df: DataFrame,
    positions: Mapping[str, Position],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return a struct per position with the values at floor(index) (`lower`) and at the next rank (`upper`)."""
    brackets = {
        name: _QuantileBracket(f"_bracket_{i}", position)
        for i, (name, position) in enumerate(positions.items())
    }
    bracketed_df, next_step, limit = (
        df,
        _QuantileBracket.opened,
        min(MAX_UNSAMPLED, MAX_GATHERED),
    )
    for seed in count():
        aggregates = [
            next_step(bracket).alias(bracket.name) for bracket in brackets.values()
        ]
        max_size = expr(
            f"greatest(0D, {', '.join(f'{bracket.name}.size' for bracket in brackets.values())})"
        )
        derived_cols = [
            max_size.alias("_size"),
            *(bracket.sampled_share() for bracket in brackets.values()),
        ]
        group_bounds = _GroupConstants(
            bracketed_df.groupBy(*by).agg(*aggregates).select("*", *derived_cols), by
        )
        if group_bounds.largest("_size") <= limit:
            break
        bracketed_df = group_bounds.added_to(df.withColumn("_draw", rand(seed << 32)))
        next_step, limit = _QuantileBracket.narrowed, MAX_GATHERED
    resolved_cols = [
        bracket.resolved().alias(name) for name, bracket in brackets.items()
    ]
    return group_bounds.added_to(df).groupBy(*by).agg(*also, *resolved_cols)


class _GroupConstants:
    """A lookup table with one row per group, computed once: collected to the driver if small, else materialized."""

    def __init__(self, df: DataFrame, by: Sequence[str]):
        self._by = list(by)
        self._rows = df.take(MAX_BROADCAST_GROUPS + 1)
        self._is_small = len(self._rows) <= MAX_BROADCAST_GROUPS
        self._table = df if self._is_small else materialize(df)

    def largest(self, column: str) -> float:
        if self._is_small:
            return max((row[column] for row in self._rows), default=0)
        return self._table.agg(F.max(column)).collect()[0][0]

    def added_to(self, df: DataFrame) -> DataFrame:
        schema = self._table.schema
        if not self._by:
            return df.withColumns(
                {field.name: _to_literal(self._rows[0][field.name]) for field in schema}
            )
        if self._is_small:
            return df.join(
                broadcast(small_table(df.sparkSession, self._rows, schema)), self._by
            )
        return df.join(self._table, self._by)


def _to_literal(value) -> Column:
    """Convert a number, or a Row of numbers, to a literal column."""

    def to_double_sql(item: float | None) -> str:
        return "double(NULL)" if item is None else f"double('{item!r}')"

    if isinstance(value, tuple):
        return expr(
            f"struct({', '.join(f'{to_double_sql(item)} AS {name}' for name, item in value.asDict().items())})"
        )
    return expr(to_double_sql(value))
