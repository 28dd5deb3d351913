"""Deduplication and missing value imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import NumericType

from ratewright.functions.columns import named, quoted
from ratewright.operators.quantiles import Position, exact_quantiles, quantile
from ratewright.session import run_concurrently
from ratewright.sources.scratch import materialize

UNKNOWN_TEXT = "Unknown"


@dataclass(frozen=True)
class ImputationStats:
    """Per-column fill values, any extra quantiles, and a DataFrame with one row per distinct non-numeric value."""

    fills: dict[str, object]
    quantiles: dict[str, float | None]
    distinct: DataFrame


def deduplicate_and_impute(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, then impute nulls using statistics from the deduplicated data.

    Fill values are computed only for columns with nulls, to avoid value counts on keys and other high-cardinality columns.
    """
    df = materialize(df.distinct())
    null_flags = df.selectExpr(
        *[f"any({quoted(name)} IS NULL)" for name in df.columns]
    ).first()
    cols_with_nulls = [
        name
        for name, has_nulls in zip(df.columns, null_flags, strict=True)
        if has_nulls
    ]
    return fill_missing(df, compute_imputation_stats(df, cols_with_nulls).fills)


def compute_imputation_stats(
    df: DataFrame,
    columns: Sequence[str],
    extra_quantiles: Mapping[str, Position] | None = None,
) -> ImputationStats:
    """Compute exact medians for numeric `columns` and modes for the rest, taking the smallest value on ties.

    All-null string columns get 'Unknown', and other all-null columns get no fill value. The medians and
    `extra_quantiles` share three scans of the materialized `df`. All modes are computed in one more scan.
    """
    numeric_cols = [name for name in _numeric_columns(df) if name in columns]
    non_numeric_cols = [name for name in columns if name not in numeric_cols]
    positions = {name: quantile(name, 0.5) for name in numeric_cols} | dict(
        extra_quantiles or {}
    )
    quantiles, (modes, distinct_df) = run_concurrently(
        df.sparkSession,
        {
            "quantiles": lambda: (
                exact_quantiles(df, positions).first().asDict() if positions else {}
            ),
            "commonest": lambda: (
                _compute_modes(df, non_numeric_cols)
                if non_numeric_cols
                else ({}, df.limit(0))
            ),
        },
    ).values()
    fill_values = {
        name: UNKNOWN_TEXT
        for name, dtype in df.dtypes
        if dtype == "string" and name in non_numeric_cols
    } | modes
    fill_values |= {
        name: quantiles[name] for name in numeric_cols if quantiles[name] is not None
    }
    return ImputationStats(
        fill_values,
        {name: quantiles[name] for name in extra_quantiles or ()},
        distinct_df,
    )


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, object], no_cast_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls from `fill_values`, ignoring absent columns. Cast numeric columns to double, except `no_cast_cols`."""
    cast_df = df.withColumns(
        {
            name: named(name).cast("double")
            for name in _numeric_columns(df)
            if name not in no_cast_cols
        }
    )
    fill_cols = [name for name in fill_values if name in df.columns]
    return cast_df.withColumns(
        {name: coalesce(named(name), literal(fill_values[name])) for name in fill_cols}
    )


def literal(value) -> Column:
    """Return a literal column. Dates are cast from strings, as `lit` cannot handle years before 1000 (e.g. 0001-01-01)."""
    return lit(value.isoformat()).cast("date") if type(value) is date else lit(value)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _compute_modes(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, object], DataFrame]:
    """Return each column's mode and a DataFrame of the distinct values.

    Values are counted with a shuffle because Spark's `mode` holds all distinct values in a single task.
    """
    aliases = [f"value_{index}" for index in range(len(columns))]
    values_df = df.select(*map(named, columns)).toDF(*aliases)
    counts_df = materialize(
        values_df.groupingSets([[alias] for alias in aliases], *aliases).agg(
            count("*").alias("count")
        )
    )
    column_index = expr(
        f"array_position(array({', '.join(f'{alias} IS NOT NULL' for alias in aliases)}), true) - 1 AS column"
    )
    modes_df = counts_df.groupBy(column_index).agg(
        expr(f"min(struct(-count, {', '.join(aliases)})) AS winner")
    )
    modes = {
        columns[index]: mode_row[aliases[index]]
        for index, mode_row in modes_df.collect()
        if index >= 0
    }
    return modes, counts_df.select(aliases).toDF(*columns)
