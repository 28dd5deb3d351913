"""Per-level aggregation of multiple categorical columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number

from ratewright.functions.columns import quoted


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], *id_cols: str, label: str = "dimension"
) -> DataFrame:
    """Unpivot `dimensions` to long format as (id_cols, label, level), dropping null levels."""
    string_df = df.selectExpr(
        *id_cols, *[f"string({quoted(name)}) AS {quoted(name)}" for name in dimensions]
    )
    return string_df.unpivot(list(id_cols), None, label, "level").filter(
        "level IS NOT NULL"
    )


def with_level_rank(
    levels_df: DataFrame, measure: str, label: str = "dimension"
) -> DataFrame:
    """Add a 1-based rank to each dimension's pre-aggregated levels, ordered by `measure` ascending, nulls last."""
    window = Window.partitionBy(label).orderBy(asc_nulls_last(measure), "level")
    return levels_df.withColumn("position", row_number().over(window))
