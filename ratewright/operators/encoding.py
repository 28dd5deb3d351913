"""Feature encoding for models, and decoding of one-hot columns back into categories."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, concat, expr, lit, when

from ratewright.errors import UnsuitableDataError
from ratewright.functions.columns import named, quoted
from ratewright.operators.levels import unpivot_dimensions
from ratewright.session import get_setting

# Each level adds a feature to every row. Higher cardinality suggests an identifier rather than a category.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class FeatureLayout:
    """A model's ordered features: numeric columns, then one 0/1 indicator per category level.

    The layout is fixed at training time so that every DataFrame is encoded the same way. Nulls,
    unseen levels and missing columns are encoded as zeros.
    """

    numeric: tuple[str, ...]
    levels: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categories: Sequence[str],
        drop_first: bool = True,
    ) -> "FeatureLayout":
        """Collect each category's levels in code point order. `drop_first` omits the first level as the baseline."""
        max_levels = int(get_setting(df.sparkSession, "maxLevels", MAX_LEVELS))
        level_rows = (
            unpivot_dimensions(df, categories).distinct().take(max_levels + 1)
            if categories
            else []
        )
        if len(level_rows) > max_levels:
            raise UnsuitableDataError(
                f"{', '.join(categories)} have more than {max_levels} levels to encode; see spark.ratewright.maxLevels."
            )
        levels = {
            name: sorted(row.level for row in level_rows if row.dimension == name)
            for name in categories
        }
        return cls(
            tuple(numeric),
            {name: tuple(values[drop_first:]) for name, values in levels.items()},
        )

    @property
    def indicator_levels(self) -> list[tuple[str, str]]:
        return [
            (category, level)
            for category, levels in self.levels.items()
            for level in levels
        ]

    @property
    def indicator_names(self) -> list[str]:
        return [f"{category}_{level}" for category, level in self.indicator_levels]

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.indicator_names]

    def level_number(self, category: str) -> Column:
        """Return the 1-based index of a row's level among the category's indicators, or 0 if it has none."""
        levels = lit(list(self.levels[category])).cast("array<string>")
        return coalesce(
            array_position(levels, named(category).cast("string")), lit(0)
        ).cast("int")

    def indicators(self, df: DataFrame) -> Column:
        """Return the one-hot indicators as a single array of integers."""
        blocks = [expr("CAST(array() AS ARRAY<INT>)")]
        for category, levels in self.levels.items():
            size = len(levels)
            level_index = (
                self.level_number(category) if category in df.columns else lit(0)
            )
            # Slice an array holding a single zero-padded 1, which keeps the plan small for any number of levels.
            padded = expr(
                f"concat(array_repeat(0, {size}), array(1), array_repeat(0, {size}))"
            )
            blocks.append(F.slice(padded, size + 2 - level_index, size))
        return concat(*blocks)

    def numbers(self, df: DataFrame) -> Column:
        """Return the numeric features as an array of doubles. Booleans become 1 or 0, and invalid values 0."""
        numeric_exprs = [
            (
                f"coalesce(nanvl(try_cast({quoted(name)} AS DOUBLE), 0D), 0D)"
                if name in df.columns
                else "0D"
            )
            for name in self.numeric
        ]
        return expr(f"CAST(array({', '.join(numeric_exprs)}) AS ARRAY<DOUBLE>)")

    def features(self, df: DataFrame) -> Column:
        """Return all features as a single array of doubles."""
        return concat(self.numbers(df), self.indicators(df).cast("array<double>"))

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with its one-hot indicator columns.

        Spark column names are case-insensitive, so colliding names get a numeric suffix: `type_suv_2`.
        """
        passthrough_cols = [name for name in df.columns if name not in self.levels]
        used_names = {name.lower() for name in passthrough_cols}
        indicators = []
        for (category, level), base_name in zip(
            self.indicator_levels, self.indicator_names, strict=True
        ):
            name, suffix = base_name, 1
            while name.lower() in used_names:
                suffix += 1
                name = f"{base_name}_{suffix}"
            used_names.add(name.lower())
            indicators.append(
                named(category).cast("string").eqNullSafe(level).cast("int").alias(name)
            )
        return df.select(*map(named, passthrough_cols), *indicators)


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]


def decode_one_hot(df: DataFrame, category: str, default: str) -> Column:
    """Return the level of a row's first set `<category>_<level>` column, or `default` if none is set."""
    prefix = f"{category}_"
    indicator_cols = [name for name in df.columns if name.startswith(prefix)]
    levels = [
        when(expr(f"boolean({quoted(name)})"), name.removeprefix(prefix))
        for name in indicator_cols
    ]
    return coalesce(*levels, lit(default))
