"""Dashboard view of the scored portfolio, with its filters and panel datasets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, isnotnull, lit, struct, when

from ratewright.functions.aggregates import total
from ratewright.functions.columns import ratio, ratio_if_positive
from ratewright.operators.encoding import decode_one_hot
from ratewright.operators.histograms import histograms, grouped_histogram
from ratewright.operators.levels import unpivot_dimensions, with_level_rank
from ratewright.operators.ordering import with_surrogate_key
from ratewright.operators.profiling import has_distinct_values
from ratewright.operators.quantiles import Position, box_statistics, rank_at_least
from ratewright.sources import aliases
from ratewright.sources.scratch import materialize

DIMENSIONS = ("region", "vehicle_type", "risk_segment")

SEGMENTS = ("Low", "Medium", "High")

# The portfolio is split into terciles by the first of these columns with at least three distinct values.
SEGMENT_MEASURES = ("expected_loss_ratio", "pure_premium", "claim_to_premium_ratio")

TABLE_COLUMNS = (
    "region",
    "age",
    "vehicle_type",
    "annual_premium",
    "pure_premium",
    "expected_loss_ratio",
    "fraud_flag",
    "risk_segment",
)

PANEL_BINS = 40


@dataclass(frozen=True)
class FilterSelection:
    """User-selected dashboard filters. None selects all non-null values, so nulls are always filtered out."""

    regions: Sequence[str] | None = None
    vehicle_types: Sequence[str] | None = None
    segments: Sequence[str] | None = None
    min_age: int | None = None
    max_age: int | None = None

    def apply(self, view: DataFrame) -> DataFrame:
        for name, values in zip(
            DIMENSIONS, (self.regions, self.vehicle_types, self.segments), strict=True
        ):
            view = view.filter(
                isnotnull(name) if values is None else col(name).isin(*values)
            )
        if "age" not in view.columns:
            return view
        age_bounds = {"age >= {}": self.min_age, "age <= {}": self.max_age}
        predicates = [
            template.format(int(bound))
            for template, bound in age_bounds.items()
            if bound is not None
        ]
        return view.filter(" AND ".join(["age IS NOT NULL", *predicates]))


def find_policy_key(portfolio: DataFrame) -> str | None:
    return aliases.find_column(portfolio.columns, "book_policy_id")


def with_vehicle_type(portfolio: DataFrame) -> DataFrame:
    """Decode `vehicle_type` from its one-hot columns if the column is missing."""
    return _with_default(
        portfolio, "vehicle_type", decode_one_hot(portfolio, "vehicle_type", "unknown")
    )


def build_view(portfolio: DataFrame) -> DataFrame:
    """Add any missing display columns to `portfolio`, leaving existing ones unchanged."""
    if find_policy_key(portfolio) is None:
        portfolio = materialize(with_surrogate_key(portfolio, "policy_id"))
    view = _with_default(
        with_vehicle_type(aliases.standardize_columns(portfolio, "annual_premium")),
        "region",
        lit("all"),
    )
    if "pure_premium" not in view.columns:
        view = aliases.standardize_columns(
            view, "expected_claim_frequency", "expected_claim_severity"
        )
        view = view.withColumn(
            "pure_premium", expr("expected_claim_frequency * expected_claim_severity")
        )
    view = _with_default(
        view, "expected_loss_ratio", ratio("pure_premium", "annual_premium")
    )
    if "fraud_label" in view.columns:
        view = _with_default(view, "fraud_flag", col("fraud_label"))
    return (
        view
        if "risk_segment" in view.columns
        else view.withColumn("risk_segment", _tercile_segment(view))
    )


def _with_default(df: DataFrame, name: str, default: Column) -> DataFrame:
    return df if name in df.columns else df.withColumn(name, default)


def _tercile_segment(view: DataFrame) -> Column:
    """Assign risk segments by tercile. The policy key breaks ties, so equal values may fall in different segments."""
    low, medium, high = SEGMENTS
    for measure in SEGMENT_MEASURES:
        if measure in view.columns and has_distinct_values(
            view, measure, len(SEGMENTS)
        ):
            cutoffs = [
                Position(measure, f"({tercile} * ({{n}} - 1) + 2) DIV 3")
                for tercile in (1, 2)
            ]
            is_medium_or_high, is_high = rank_at_least(
                view, cutoffs, find_policy_key(view)
            )
            return (
                when(is_high, high)
                .when(is_medium_or_high, medium)
                .when(isnotnull(measure), low)
            )
    return lit(medium)


def table(view: DataFrame) -> DataFrame:
    """Select the columns shown in the dashboard's policy table."""
    return view.select(
        find_policy_key(view), *[name for name in TABLE_COLUMNS if name in view.columns]
    )


def filter_options(view: DataFrame) -> DataFrame:
    """Return each filter's options in display order and the age slider bounds, scanning the portfolio once."""
    view = materialize(
        view.select(
            [name for name in (*DIMENSIONS, "age") if name in view.columns]
        ).distinct()
    )
    levels = unpivot_dimensions(view, DIMENSIONS, label="filter_name").distinct()
    options = with_level_rank(levels, "level", "filter_name").withColumnRenamed(
        "level", "choice"
    )
    if "age" not in view.columns:
        return options
    age_bounds = view.selectExpr("int(min(age)) AS age_min", "int(max(age)) AS age_max")
    return options.union(
        unpivot_dimensions(age_bounds, age_bounds.columns).withColumn(
            "position", lit(1)
        )
    )


def _kpi_aggregates() -> list[Column]:
    premium = total("annual_premium")
    loss = total("pure_premium")
    return [
        count("*").alias("policy_count"),
        avg("annual_premium").alias("avg_premium"),
        avg("pure_premium").alias("avg_pure_premium"),
        ratio_if_positive(loss, premium).alias("portfolio_loss_ratio"),
        (premium - loss).alias("total_expected_profit"),
    ]


def headline(filtered_df: DataFrame) -> DataFrame:
    """Return the headline KPIs as a single row, or no rows if the input is empty."""
    return filtered_df.agg(*_kpi_aggregates()).filter("policy_count > 0")


def build_kpi_cube(filtered_df: DataFrame) -> DataFrame:
    """Aggregate the headline KPIs for every combination of filter dimensions; a null dimension means "all"."""
    return filtered_df.cube(*DIMENSIONS).agg(*_kpi_aggregates())


def group_means(filtered_df: DataFrame) -> DataFrame:
    """Compute policy count, mean premium, mean loss ratio and fraud rate per region, vehicle type and segment."""
    df = _with_default(filtered_df, "fraud_flag", lit(None).cast("int"))
    levels = unpivot_dimensions(
        df, DIMENSIONS, "annual_premium", "expected_loss_ratio", "fraud_flag"
    )
    return levels.groupBy("dimension", "level").agg(
        count("*").alias("policy_count"),
        avg("annual_premium").alias("avg_premium"),
        avg("expected_loss_ratio").alias("avg_loss_ratio"),
        expr("avg(double(fraud_flag)) AS fraud_rate"),
    )


def pure_premium_boxes(filtered_df: DataFrame) -> DataFrame:
    return box_statistics(filtered_df, "pure_premium", "policy_count", ["vehicle_type"])


def pure_premium_histogram(filtered_df: DataFrame) -> DataFrame:
    return histograms(filtered_df, {"pure_premium": PANEL_BINS}, "policy_count")


def premium_scatter(filtered_df: DataFrame) -> DataFrame:
    """Select each policy's premium and expected loss for the scatter plot."""
    return filtered_df.select(
        find_policy_key(filtered_df), "annual_premium", "pure_premium"
    )


def loss_histogram(portfolio: DataFrame) -> DataFrame:
    """Compute histograms of actual loss per policy, grouped by fraud label, with shared bins."""
    df = aliases.standardize_columns(
        portfolio, "total_claim_amount_per_policy", "fraud_label"
    )
    return grouped_histogram(
        df, "total_claim_amount_per_policy", PANEL_BINS, "fraud_label", "policy_count"
    )


def monitor_figures(priced_df: DataFrame) -> DataFrame:
    """Return one row with portfolio totals, mean loss ratio and box plot statistics for fraud probability."""
    totals = struct(
        count("*").alias("policy_count"),
        total("annual_premium").alias("total_premium"),
        total("pure_premium").alias("total_pure_premium"),
        avg("expected_loss_ratio").alias("avg_loss_ratio"),
    )
    scored_df = _with_default(priced_df, "fraud_probability", lit(None).cast("double"))
    box_stats = box_statistics(scored_df, "fraud_probability", "scored").drop("scored")
    return box_stats.withColumn("totals", priced_df.agg(totals).scalar()).select(
        "totals.*", *box_stats.columns
    )
