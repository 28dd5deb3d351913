"""Jobs that build the datasets for the pricing dashboard and the portfolio monitor."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ratewright.insurance import dashboard, pricing
from ratewright.insurance.dashboard import FilterSelection
from ratewright.operators.histograms import histograms
from ratewright.sources import aliases
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import BOOK_LOCATIONS, Sources
from ratewright.sources.scratch import materialize

log = logging.getLogger(__name__)

# All but the lowest risk segment, for both the dashboard's three segments and the pricing job's four.
RISKIER_SEGMENTS = (*dashboard.SEGMENTS[1:], *pricing.RISK_SEGMENTS[1:])


def pricing_dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    export_dir: str | None = None,
    locations: Sequence[str] = BOOK_LOCATIONS,
    regions: Sequence[str] | None = None,
    vehicle_types: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    min_age: int | None = None,
    max_age: int | None = None,
) -> DataFrame:
    """Write all pricing dashboard panels for the given filters, export the matching rows, and return the KPIs.

    The portfolio is read from the first existing path in `locations`; relative paths resolve against the source
    directory. The export is written to the new directory `export_dir`, if given.
    """
    outputs = Outputs(spark, output_dir)
    view_df = dashboard.build_view(Sources(spark, source_dir).scored_book(locations))
    filtered_df = materialize(
        FilterSelection(regions, vehicle_types, segments, min_age, max_age).apply(
            view_df
        )
    )
    panels = {
        "pure_premium_boxes": lambda: dashboard.pure_premium_boxes(filtered_df),
        "pure_premium_histogram": lambda: dashboard.pure_premium_histogram(filtered_df),
        "premium_scatter": lambda: dashboard.premium_scatter(filtered_df),
        "group_means": lambda: dashboard.group_means(filtered_df),
        "price_simulation": lambda: pricing.compute_premium_sensitivity(
            pricing.with_profit(filtered_df)
        ),
        "filter_options": lambda: dashboard.filter_options(view_df),
        "headline": lambda: dashboard.headline(filtered_df),
    }
    if "fraud_flag" in view_df.columns and aliases.find_column(
        view_df.columns, "total_claim_amount_per_policy"
    ):
        panels["loss_histogram"] = lambda: dashboard.loss_histogram(filtered_df)
    _export_filtered_policies(filtered_df, outputs, export_dir)
    return outputs.write_all(panels)["headline"]


def portfolio_monitor_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    locations: Sequence[str] = BOOK_LOCATIONS,
    regions: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Write the portfolio monitor's histograms, and return its totals and fraud probability box plot statistics."""
    portfolio_df = Sources(spark, source_dir).scored_book(locations)
    if segments is not None:
        portfolio_df = dashboard.build_view(portfolio_df).filter(
            col("risk_segment").isin(*segments)
        )
    if regions is not None:
        portfolio_df = aliases.standardize_columns(portfolio_df, "region").filter(
            col("region").isin(*regions)
        )
    priced_df = pricing.with_pure_premium(portfolio_df, undefined_ratio_is_zero=True)
    panels = {
        "monitor_figures": lambda: dashboard.monitor_figures(priced_df),
        "premium_histogram": lambda: histograms(
            priced_df, {"annual_premium": pricing.PRICING_BINS}, "policy_count"
        ),
        "stressed_pure_premium_histograms": lambda: pricing.compute_stress_histograms(
            priced_df
        ),
    }
    if "risk_segment" in priced_df.columns:
        panels["segment_sizes"] = lambda: priced_df.groupBy("risk_segment").agg(
            count("*").alias("policy_count")
        )
    return Outputs(spark, output_dir).write_all(panels)["monitor_figures"]


def dashboard_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dashboard table: decode vehicle types, add display names and assign three equal-sized risk segments."""
    return dashboard.table(_read_dashboard_view(spark, source_dir))


def dashboard_filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the options for the region, vehicle, segment and age filters."""
    return dashboard.filter_options(_read_dashboard_view(spark, source_dir))


def dashboard_filtered_export(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    export_dir: str | None = None,
    regions: Sequence[str] | None = None,
    vehicle_types: Sequence[str] | None = ("sedan", "sports_car"),
    segments: Sequence[str] | None = RISKIER_SEGMENTS,
    min_age: int | None = 25,
    max_age: int | None = 60,
) -> DataFrame:
    """Export the policies matching the filters as CSV; defaults to higher-risk sedans and sports cars.

    The files are written directly to the new directory `export_dir`, if given.
    """
    filtered_df = FilterSelection(
        regions, vehicle_types, segments, min_age, max_age
    ).apply(dashboard_table(spark, source_dir))
    _export_filtered_policies(filtered_df, Outputs(spark, output_dir), export_dir)
    return filtered_df


def dashboard_group_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute policy count, mean premium, mean loss ratio and fraud rate by region, vehicle type and segment."""
    return dashboard.group_means(
        FilterSelection().apply(_read_dashboard_view(spark, source_dir))
    )


def dashboard_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute box plot statistics of pure premium for each vehicle type."""
    return dashboard.pure_premium_boxes(
        FilterSelection().apply(_read_dashboard_view(spark, source_dir))
    )


def dashboard_loss_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute loss histograms for fraudulent and non-fraudulent policies across the full portfolio."""
    return dashboard.loss_histogram(Sources(spark, source_dir).scored_book())


def dashboard_kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute the KPIs for every combination of region, vehicle type and segment."""
    return dashboard.build_kpi_cube(
        FilterSelection().apply(_read_dashboard_view(spark, source_dir))
    )


def _read_dashboard_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.build_view(Sources(spark, source_dir).scored_book())


def _export_filtered_policies(
    filtered_df: DataFrame, outputs: Outputs, export_dir: str | None
) -> None:
    if outputs.export("filtered_policies", filtered_df, export_dir).isEmpty():
        log.warning("No policy matches the selected filters.")
