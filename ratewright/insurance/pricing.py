"""Pure premiums, risk segments, profit and what-if scenarios derived from expected frequency and severity."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from ratewright.errors import UnsuitableDataError
from ratewright.functions import rules
from ratewright.functions.aggregates import correlation, prediction_errors, total
from ratewright.functions.columns import ratio, ratio_if_positive, ratio_or_zero
from ratewright.operators.histograms import histograms, grouped_histogram
from ratewright.operators.levels import unpivot_dimensions, with_level_rank
from ratewright.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
    quartiles,
)
from ratewright.sources import aliases
from ratewright.sources.scratch import small_table

log = logging.getLogger(__name__)

PRICE_COLUMNS = (
    "expected_claim_frequency",
    "expected_claim_severity",
    "pure_premium",
    "expected_loss_ratio",
)

RISK_SEGMENTS = ("Low Risk", "Medium Risk", "High Risk", "Very High Risk")

# The repricing scenario raises the premium of these segments by this factor.
REPRICED_SEGMENTS = ("High Risk", "Very High Risk")
PRICE_INCREASE_FACTOR = 1.10

FRAUD_MODEL_COST = 200_000.0

# The flagging predicate for each fraud signal type, and the signal types of columns that are not binary predictions.
FLAG_RULES = {
    "probability": f"{{}} >= {rules.ALERT_PROBABILITY}",
    "prediction": "floor(double({})) = 1",
    "observed": "{} > 0",
}
SIGNAL_KINDS = {
    "fraud_probability": "probability",
    "fraud_count_per_policy": "observed",
}

PRICE_ADJUSTMENTS_PCT = range(-20, 21)
SEVERITY_STRESS_PCT = range(80, 151, 5)
PRICING_BINS = 30


def with_pure_premium(
    portfolio: DataFrame, undefined_ratio_is_zero: bool = False
) -> DataFrame:
    """Add `pure_premium` (the expected loss), `expected_loss_ratio` and `profit`."""
    portfolio = aliases.standardize_columns(
        portfolio,
        "annual_premium",
        "expected_claim_frequency",
        "expected_claim_severity",
    )
    priced_df = portfolio.withColumn(
        "pure_premium", expr("expected_claim_frequency * expected_claim_severity")
    )
    loss_ratio = (ratio_or_zero if undefined_ratio_is_zero else ratio)(
        "pure_premium", "annual_premium"
    )
    return with_profit(priced_df.withColumn("expected_loss_ratio", loss_ratio))


def with_profit(priced_df: DataFrame) -> DataFrame:
    return priced_df.withColumn("profit", expr("annual_premium - pure_premium"))


def compute_segment_edges(priced_df: DataFrame) -> Sequence[float | None]:
    """Compute the exact quartiles of pure premium."""
    edges = exact_quantiles(priced_df, quartiles("pure_premium")).collect()[0]
    if edges.median is not None and len(set(edges)) < len(edges):
        raise UnsuitableDataError(
            f"The quartile edges of pure premium coincide and give no four segments: {edges}."
        )
    return edges


def approximate_segment_edges(priced_df: DataFrame) -> Sequence[float | None]:
    """Approximate `compute_segment_edges` with a quantile sketch. Edges may be equal, which leaves a segment empty."""
    estimate = approximate_quantiles(
        priced_df, "pure_premium", list(QUARTILES.values())
    ).collect()[0]
    return estimate.quantiles or [None] * len(QUARTILES)


def with_risk_segments(
    priced_df: DataFrame, edges: Sequence[float | None] | None = None
) -> DataFrame:
    """Add `risk_segment` using `edges` as inclusive upper bounds, defaulting to the portfolio's quartiles."""
    upper_edges = dict(
        zip(
            RISK_SEGMENTS,
            [*(edges or compute_segment_edges(priced_df)), float("inf")],
            strict=True,
        )
    )
    return priced_df.withColumn("risk_segment", rules.band("pure_premium", upper_edges))


def segment_profitability(segmented_df: DataFrame) -> DataFrame:
    """Compute policy count and mean premium, expected loss, profit and loss ratio per segment, including empty ones."""
    labels = small_table(
        segmented_df.sparkSession,
        [(segment,) for segment in RISK_SEGMENTS],
        "risk_segment string",
    )
    df = segmented_df.filter("pure_premium IS NOT NULL").unionByName(
        labels, allowMissingColumns=True
    )
    return df.groupBy("risk_segment").agg(
        count("pure_premium").alias("policy_count"),
        avg("annual_premium").alias("avg_premium"),
        avg("pure_premium").alias("avg_expected_loss"),
        avg("profit").alias("avg_profit"),
        avg("expected_loss_ratio").alias("avg_loss_ratio"),
    )


def pure_premium_by_group(
    priced_df: DataFrame, dimensions: Sequence[str] = ("region", "vehicle_type")
) -> DataFrame:
    """Rank the levels of each dimension by mean pure premium."""
    levels = unpivot_dimensions(
        aliases.standardize_columns(priced_df, *dimensions), dimensions, "pure_premium"
    )
    means = levels.groupBy("dimension", "level").agg(
        count("pure_premium").alias("policy_count"),
        avg("pure_premium").alias("avg_pure_premium"),
    )
    return with_level_rank(means, "avg_pure_premium")


def price_histograms(priced_df: DataFrame) -> DataFrame:
    measures = priced_df.selectExpr(
        "annual_premium AS premium", "pure_premium", "expected_loss_ratio"
    )
    return histograms(
        measures, dict.fromkeys(measures.columns, PRICING_BINS), "policy_count"
    )


def validate_prices(priced_df: DataFrame) -> DataFrame:
    """Return one row of error metrics comparing each policy's pure premium with its actual loss."""
    actual_col = aliases.require_column(priced_df, "total_claim_amount_per_policy")
    return priced_df.dropna(subset=["pure_premium", actual_col]).agg(
        count("*").alias("policy_count"),
        *prediction_errors(actual_col, "pure_premium"),
        correlation(actual_col, "pure_premium").alias("correlation"),
        F.max(greatest(actual_col, "pure_premium")).alias("max_loss"),
    )


def fraud_savings(
    portfolio: DataFrame,
    signal_cols: dict[str, str],
    model_cost: float = FRAUD_MODEL_COST,
) -> DataFrame:
    """Compute the savings from blocking flagged policies per signal type. `signal_cols` maps each type to its column."""
    signal_structs = []
    for signal_type, signal_col in signal_cols.items():
        is_flagged = expr(FLAG_RULES[signal_type].format(signal_col))
        aggs = [
            count_if(is_flagged).alias("flagged_policies"),
            _sum_fraud_savings(portfolio, is_flagged).alias("fraud_savings"),
        ]
        signal_structs.append(struct(lit(signal_type).alias("signal"), *aggs))
    savings_by_signal = portfolio.agg(array(*signal_structs).alias("outcomes")).select(
        inline("outcomes")
    )
    return savings_by_signal.withColumn(
        "roi", ratio_if_positive("fraud_savings", lit(model_cost))
    )


def _sum_fraud_savings(portfolio: DataFrame, is_flagged: Column) -> Column:
    return total(
        when(
            is_flagged,
            col(aliases.require_column(portfolio, "total_claim_amount_per_policy")),
        )
    )


def business_case(
    segmented_df: DataFrame,
    model_cost: float = FRAUD_MODEL_COST,
    increase_factor: float = PRICE_INCREASE_FACTOR,
) -> DataFrame:
    """Return one row with expected profit, fraud model ROI and the totals after repricing the high-risk segments."""
    signal_col = aliases.find_column(segmented_df.columns, "fraud_signal")
    if signal_col is None:
        log.warning(
            "The book has no fraud signal column, so the fraud figures are left empty."
        )
        savings = lit(None).cast("double")
    else:
        savings = _sum_fraud_savings(
            segmented_df,
            expr(
                FLAG_RULES[SIGNAL_KINDS.get(signal_col, "prediction")].format(
                    signal_col
                )
            ),
        )
    factor = when(
        col("risk_segment").isin(*REPRICED_SEGMENTS), increase_factor
    ).otherwise(1.0)
    repriced_premium = col("annual_premium") * factor
    premium = total("annual_premium")
    loss = total("pure_premium")
    new_premium = total(repriced_premium)
    return segmented_df.agg(
        premium.alias("total_premium"),
        loss.alias("total_expected_loss"),
        total("profit").alias("total_profit"),
        avg("profit").alias("avg_profit"),
        ratio_if_positive(loss, premium).alias("loss_ratio"),
        savings.alias("fraud_savings"),
        ratio_if_positive(savings, lit(model_cost)).alias("fraud_roi"),
        new_premium.alias("new_premium"),
        total(repriced_premium - col("pure_premium")).alias("new_profit"),
        ratio_if_positive(loss, new_premium).alias("new_loss_ratio"),
    )


def compute_premium_sensitivity(
    priced_df: DataFrame, adjustments_pct: Sequence[int] = PRICE_ADJUSTMENTS_PCT
) -> DataFrame:
    """Compute profit and loss ratio before and after each portfolio-wide price adjustment.

    Premium and profit are linear in the price, so four sums from a single scan cover any number of scenarios.
    """
    totals = priced_df.agg(
        total("annual_premium").alias("premium"),
        total("pure_premium").alias("loss"),
        total("profit").alias("profit"),
        total(when(isnotnull("profit"), col("annual_premium"))).alias(
            "premium_with_profit"
        ),
    )
    return totals.withColumn(
        "adjustment_pct", _explode_percentages(adjustments_pct)
    ).selectExpr(
        "adjustment_pct",
        "premium * (1 + adjustment_pct / 100) AS new_premium",
        "profit AS base_profit",
        "profit + premium_with_profit * adjustment_pct / 100 AS new_profit",
        "IF(premium > 0, loss / premium, NULL) AS base_loss_ratio",
        "IF(new_premium > 0, loss / new_premium, NULL) AS new_loss_ratio",
    )


def compute_stress_histograms(
    priced_df: DataFrame, multipliers_pct: Sequence[int] = SEVERITY_STRESS_PCT
) -> DataFrame:
    """Compute a pure premium histogram for each severity multiplier, with shared bins."""
    scenarios = priced_df.select(
        "pure_premium", _explode_percentages(multipliers_pct).alias("multiplier_pct")
    )
    stressed_df = scenarios.withColumn(
        "stressed", expr("pure_premium * (multiplier_pct / 100)")
    )
    return grouped_histogram(
        stressed_df, "stressed", PRICING_BINS, "multiplier_pct", "policy_count"
    )


def _explode_percentages(percentages: Sequence[int]) -> Column:
    return expr(
        f"explode(array({', '.join(str(int(percent)) for percent in percentages)}))"
    )
