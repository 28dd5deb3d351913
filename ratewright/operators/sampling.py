"""Deterministic sampling based on key hashes, independent of row order, partitioning and task retries."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, floor, lit, when

from ratewright.errors import SettingsError, UnsuitableDataError
from ratewright.functions.columns import is_true, named, uniform
from ratewright.operators.ordering import repeat_rows, with_surrogate_key
from ratewright.operators.quantiles import Position, rank_at_least

SEED = 42
TEST_SHARE = 0.2
MAX_STRATA = 50


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(uniform(seed, key), key).limit(size)


def is_test_row(key: str, test_share: float = TEST_SHARE, seed: int = SEED) -> Column:
    """Assign each key to the test set independently. Needs no scan, but matches `test_share` only in expectation."""
    return uniform(seed, key) < float(_validate_test_share(test_share))


def with_holdout(
    df: DataFrame,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    stratify: str | None = None,
    name: str = "is_test",
) -> DataFrame:
    """Flag exactly ceil(n * test_share) of n rows as test rows, per class of the `stratify` column if given."""
    fraction = _validate_test_share(test_share)
    test_size = f"({{n}} * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    rand = uniform(seed, key)
    rand_exprs = (
        [
            when(named(stratify) == label, rand)
            for label in _distinct_labels(df, stratify)
        ]
        if stratify
        else [rand]
    )
    if not rand_exprs:
        return df.withColumn(name, lit(False))
    rand_cols = {f"_draw_{index}": column for index, column in enumerate(rand_exprs)}
    rand_df = df.withColumns(rand_cols)
    train_conditions = rank_at_least(
        rand_df, [Position(column, test_size) for column in rand_cols], key
    )
    return rand_df.withColumn(name, is_true(~coalesce(*train_conditions))).drop(
        *rand_cols
    )


def with_random_parent(
    df: DataFrame, parents_df: DataFrame, parent_key: str, name: str, seed: int = SEED
) -> DataFrame:
    """Add a foreign key sampled uniformly with replacement from `parents_df`, or null if it is empty.

    Duplicate rows are numbered first so that each is assigned a parent independently.
    """
    columns = [named(column) for column in df.columns]
    numbered_df = repeat_rows(
        df.groupBy(*columns).agg(count("*").alias("_copies")), "_copies", "_copy"
    )
    assigned_df = numbered_df.withColumn(
        "_seat", floor(uniform(seed, *columns, "_copy") * parents_df.count())
    )
    parent_lookup_df = with_surrogate_key(
        parents_df.select(named(parent_key).alias(name)), "_seat"
    )
    return assigned_df.join(parent_lookup_df, "_seat", "left").select(*columns, name)


def _validate_test_share(test_share: float) -> Fraction:
    if not 0 <= test_share <= 1:
        raise SettingsError(
            f"The test share must lie between 0 and 1, not at {test_share}."
        )
    return Fraction(test_share).limit_denominator(100_000)


def _distinct_labels(df: DataFrame, column: str) -> list:
    labels = [
        row[0] for row in df.select(column).dropna().distinct().take(MAX_STRATA + 1)
    ]
    if len(labels) > MAX_STRATA:
        raise UnsuitableDataError(
            f"{column} has more than {MAX_STRATA} classes, too many to stratify by."
        )
    return labels
