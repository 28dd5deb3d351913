"""Null-safe arithmetic and other column helpers. An undefined result is null, never NaN or an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(column: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots as part of the name rather than as nested field access."""
    return expr(quoted(column)) if isinstance(column, str) else column


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return try_divide(named(numerator), named(denominator))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if it is undefined."""
    return zero_if_null(ratio(numerator, denominator))


def ratio_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return when(named(denominator) > 0, ratio(numerator, denominator))


def zero_if_null(column: ColumnOrName) -> Column:
    return coalesce(named(column), lit(0))


def clip(column: ColumnOrName, low: float, high: float | None = None) -> Column:
    """Clip `column` to [low, high]. Unlike `greatest` and `least`, this preserves nulls."""
    column = named(column)
    clipped = when(column < low, low)
    if high is not None:
        clipped = clipped.when(column > high, high)
    return clipped.otherwise(column)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    column = named(column)
    return when(F.abs(column) < float("inf"), column)


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 if `condition` is true, otherwise 0."""
    return is_true(condition).cast("int")


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) by hashing `seed` and `keys`.

    Unlike `rand`, it is deterministic regardless of row order, partitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *map(named, keys)), 11) / float(2**53)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(named(timestamp)) / 86400).cast("int")
    )
