"""Exploratory analyses of an insurance book: portfolio, frequency, severity, fraud and economic sensitivity.

Each function takes a master table whose columns may use any of their known aliases, and returns
summary statistics or chart data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    regr_count,
    stddev_samp,
    struct,
    var_samp,
)
from pyspark.sql.types import NumericType

from ratewright.functions import rules
from ratewright.functions.aggregates import (
    correlation,
    dispersion,
    skewness_and_kurtosis,
    linear_fit_coefficients,
)
from ratewright.functions.columns import to_indicator, is_true, ratio
from ratewright.operators.correlation import correlation_matrix
from ratewright.operators.histograms import (
    density_curves,
    histograms,
    grouped_histogram,
)
from ratewright.operators.joins import union_all
from ratewright.operators.levels import unpivot_dimensions, with_level_rank
from ratewright.operators.quantiles import (
    approximate_quantiles,
    box_statistics,
    exact_quantiles,
    quantile,
)
from ratewright.sources import aliases
from ratewright.sources.scratch import materialize, small_table

# A finding is flagged when its value exceeds its threshold.
THRESHOLDS = {
    "mean_loss_ratio": 0.8,
    "mean_frequency": 0.15,
    "dispersion": 1.5,
    "inflation_corr": 0.2,
    "region_risk_corr": 0.2,
    "amount_skewness": 1.0,
    "amount_kurtosis": 5.0,
    "fraud_amount_gap": 0.0,
    "fraud_delay_gap": 0.0,
}

PORTFOLIO_BINS = {"claim_frequency": 30, "loss_ratio": 30, "exposure_years": 20}
CURVE_MEASURES = ("claim_frequency", "loss_ratio")
AMOUNT_BINS = 35
DELAY_BINS = 30
AMOUNT_PERCENTILES = (25, 50, 75, 90)

BOX_PLOT_FACTORS = ("age_band", "vehicle_type", "region")


def with_policy_measures(policy_master: DataFrame) -> DataFrame:
    """Ensure exposure, claim count, `claim_frequency` and `loss_ratio` columns exist, deriving any missing ones."""
    df = aliases.standardize_columns(policy_master, "exposure_years")
    if "claim_frequency" in df.columns and not aliases.find_column(
        df.columns, "total_claims_per_policy"
    ):
        df = df.withColumn(
            "total_claims_per_policy",
            expr("claim_frequency * nullif(exposure_years, 0)"),
        )
    df = aliases.standardize_columns(df, "total_claims_per_policy")
    if "claim_frequency" not in df.columns:
        # Adding 0 normalises -0.0 to 0.0 for claim-free policies with a negative duration.
        df = df.withColumn(
            "claim_frequency", ratio("total_claims_per_policy", "exposure_years") + 0
        )
    if "loss_ratio" not in df.columns:
        loss_col = aliases.require_column(df, "total_claim_amount_per_policy")
        premium_col = aliases.require_column(df, "earned_premium")
        df = df.withColumn("loss_ratio", ratio(loss_col, premium_col))
    return df


def portfolio_overview(policy_master: DataFrame) -> DataFrame:
    """Return one row of portfolio averages, flagged `risky` if loss ratio or frequency exceeds its threshold."""
    df = with_policy_measures(policy_master)
    if "fraud_count_per_policy" in df.columns and not aliases.find_column(
        df.columns, "fraud_label"
    ):
        df = df.withColumn(
            "fraud_label", to_indicator(expr("fraud_count_per_policy > 0"))
        )
    averages = aliases.standardize_columns(
        df, "earned_premium", "fraud_label"
    ).selectExpr(
        "count(*) AS policy_count",
        "avg(exposure_years) AS avg_exposure",
        "avg(claim_frequency) AS avg_claim_frequency",
        "avg(earned_premium) AS avg_premium",
        "avg(loss_ratio) AS avg_loss_ratio",
        "avg(double(fraud_label)) AS fraud_rate",
    )
    high_loss_ratio = col("avg_loss_ratio") > THRESHOLDS["mean_loss_ratio"]
    return averages.withColumn(
        "risky",
        is_true(
            high_loss_ratio
            | (col("avg_claim_frequency") > THRESHOLDS["mean_frequency"])
        ),
    )


def portfolio_histograms(policy_master: DataFrame) -> DataFrame:
    measures = materialize(with_policy_measures(policy_master).select(*PORTFOLIO_BINS))
    return histograms(measures, PORTFOLIO_BINS, "policy_count")


def portfolio_density_curves(policy_master: DataFrame) -> DataFrame:
    measures = materialize(with_policy_measures(policy_master).select(*CURVE_MEASURES))
    return density_curves(measures, CURVE_MEASURES)


def with_age_band(df: DataFrame) -> DataFrame:
    if "age_band" in df.columns:
        return df
    return aliases.standardize_columns(df, "age").withColumn(
        "age_band", rules.age_band()
    )


def frequency_by_factor(policy_master: DataFrame) -> DataFrame:
    """Rank the levels of each rating factor by mean claim frequency, including empty age bands."""
    factors = [*BOX_PLOT_FACTORS, "bonus_malus"]
    df = aliases.standardize_columns(
        with_age_band(with_policy_measures(policy_master)), *factors
    )
    df = df.withColumn("bonus_malus", expr("try_cast(bonus_malus AS DECIMAL(38, 2))"))
    levels = unpivot_dimensions(df, factors, "claim_frequency", label="factor")
    age_band_placeholders = [(None, "age_band", band) for band in rules.AGE_BANDS]
    levels = levels.union(
        small_table(df.sparkSession, age_band_placeholders, levels.schema.toNullable())
    )
    means = levels.groupBy("factor", "level").agg(
        count("claim_frequency").alias("policy_count"),
        avg("claim_frequency").alias("avg_claim_frequency"),
    )
    return with_level_rank(means, "avg_claim_frequency", "factor")


def frequency_boxes(policy_master: DataFrame) -> DataFrame:
    df = aliases.standardize_columns(
        with_age_band(with_policy_measures(policy_master)), *BOX_PLOT_FACTORS
    )
    materialized = materialize(df.select(*BOX_PLOT_FACTORS, "claim_frequency"))
    levels = unpivot_dimensions(
        materialized, BOX_PLOT_FACTORS, "claim_frequency", label="factor"
    )
    return box_statistics(
        levels, "claim_frequency", "policy_count", ["factor", "level"]
    )


def compute_policy_correlations(policy_master: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the policy master's numeric columns, excluding ID columns."""
    df = with_policy_measures(policy_master)
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return correlation_matrix(
        df, [name for name in numeric_cols if not name.endswith("_id")]
    )


def claim_count_dispersion(df: DataFrame, count_col: str) -> DataFrame:
    """Return one row with the claim count mean and variance, flagging overdispersion relative to a Poisson model."""
    stats = df.agg(avg(count_col), var_samp(count_col), dispersion(count_col)).toDF(
        "mean", "variance", "dispersion"
    )
    return stats.withColumn(
        "overdispersed", is_true(col("dispersion") > THRESHOLDS["dispersion"])
    )


def severity_moments(claims: DataFrame) -> DataFrame:
    """Return one row of summary statistics for claim amounts, with a `heavy_tailed` flag."""
    extra_aggs = [
        count("claim_amount").alias("claim_count"),
        avg("claim_amount").alias("mean"),
        stddev_samp("claim_amount").alias("std"),
        *skewness_and_kurtosis("claim_amount"),
    ]
    df = aliases.standardize_columns(claims, "claim_amount")
    moments = exact_quantiles(
        df, {"median": quantile("claim_amount", 0.5)}, also=extra_aggs
    )
    exceeds_threshold = (col("skewness") > THRESHOLDS["amount_skewness"]) | (
        col("kurtosis") > THRESHOLDS["amount_kurtosis"]
    )
    is_heavy_tailed = is_true(exceeds_threshold).alias("heavy_tailed")
    return moments.select(
        "claim_count", "mean", "median", "std", "skewness", "kurtosis", is_heavy_tailed
    )


def severity_histograms(claims: DataFrame) -> DataFrame:
    amounts = aliases.standardize_columns(claims, "claim_amount").selectExpr(
        "claim_amount AS raw", "log1p(claim_amount) AS log"
    )
    return histograms(
        amounts, dict.fromkeys(amounts.columns, AMOUNT_BINS), "claim_count"
    )


def approximate_amount_quantiles(claim_master: DataFrame) -> DataFrame:
    """Estimate claim amount percentiles, overall and per region, with a rank error of at most 0.1%."""
    claims = aliases.standardize_columns(claim_master, "claim_amount", "region")
    levels = unpivot_dimensions(
        claims.withColumn("all", lit("all")), ["all", "region"], "claim_amount"
    )
    probabilities = [percent / 100 for percent in AMOUNT_PERCENTILES]
    sketches = approximate_quantiles(
        levels, "claim_amount", probabilities, ["dimension", "level"]
    )
    exploded = sketches.select(
        "*", posexplode(lit(list(AMOUNT_PERCENTILES))).alias("index", "percent")
    )
    return exploded.selectExpr(
        "dimension",
        "level",
        "percent",
        "size AS claim_count",
        "quantiles[index] AS amount",
    )


def fraud_rate_by_group(claim_master: DataFrame) -> DataFrame:
    """Rank regions and vehicle types by fraud rate among labelled claims."""
    df = aliases.standardize_columns(
        claim_master, "region", "vehicle_type", "fraud_label"
    )
    levels = unpivot_dimensions(df, ["region", "vehicle_type"], "fraud_label")
    rates = levels.groupBy("dimension", "level").agg(
        count("*").alias("claim_count"),
        count("fraud_label").alias("labelled_count"),
        expr("avg(double(fraud_label)) AS fraud_rate"),
    )
    return with_level_rank(rates, "fraud_rate")


def fraud_amount_boxes(claims: DataFrame) -> DataFrame:
    df = aliases.standardize_columns(claims, "claim_amount", "fraud_label")
    return box_statistics(df, "claim_amount", "claim_count", ["fraud_label"])


def fraud_delay_density(claims: DataFrame) -> DataFrame:
    df = aliases.standardize_columns(claims, "claim_report_delay_days", "fraud_label")
    return grouped_histogram(
        df,
        "claim_report_delay_days",
        DELAY_BINS,
        "fraud_label",
        "claim_count",
        with_density=True,
    )


def fraud_median_gaps(claims: DataFrame) -> DataFrame:
    """Return one row with the median amount and report delay per class, and the gaps (fraud minus non-fraud)."""
    measures = {"amount": "claim_amount", "delay": "claim_report_delay_days"}
    df = aliases.standardize_columns(claims, "fraud_label", *measures.values())
    medians = exact_quantiles(
        df,
        {name: quantile(column, 0.5) for name, column in measures.items()},
        ["fraud_label"],
    )
    exprs = []
    for name in measures:
        fraud, non_fraud = (
            f"max({name}) FILTER (WHERE int(fraud_label) = {label})" for label in (1, 0)
        )
        exprs += [
            f"{fraud} AS fraud_{name}",
            f"{non_fraud} AS honest_{name}",
            f"{fraud} - {non_fraud} AS fraud_{name}_gap",
        ]
    return medians.selectExpr(*exprs)


def economic_sensitivity(policy_master: DataFrame) -> DataFrame:
    """Compute the linear fit and correlation of loss ratio vs. inflation and claim frequency vs. region risk index."""
    df = aliases.standardize_columns(
        with_policy_measures(policy_master), "inflation", "region_risk_index"
    )

    def build_regression_stats(
        driver: str, x: str, y: str, threshold_key: str
    ) -> Column:
        corr = correlation(x, y)
        return struct(
            lit(driver).alias("driver"),
            regr_count(y, x).alias("policy_count"),
            *linear_fit_coefficients(x, y),
            corr.alias("correlation"),
            is_true(corr > THRESHOLDS[threshold_key]).alias("sensitive"),
        )

    regressions = array(
        build_regression_stats(
            "inflation_index", "inflation", "loss_ratio", "inflation_corr"
        ),
        build_regression_stats(
            "region_risk_index",
            "region_risk_index",
            "claim_frequency",
            "region_risk_corr",
        ),
    )
    return df.agg(regressions.alias("relations")).select(inline("relations"))


def findings(
    overview: DataFrame,
    count_dispersion: DataFrame,
    sensitivity: DataFrame,
    moments: DataFrame,
    gaps: DataFrame,
) -> DataFrame:
    """Combine the study results into one row per finding, flagging values that exceed their threshold."""
    metric_dfs = {
        "mean_loss_ratio": overview.select("avg_loss_ratio"),
        "mean_frequency": overview.select("avg_claim_frequency"),
        "dispersion": count_dispersion.select("dispersion"),
        "inflation_corr": sensitivity.filter("driver = 'inflation_index'").select(
            "correlation"
        ),
        "region_risk_corr": sensitivity.filter("driver = 'region_risk_index'").select(
            "correlation"
        ),
        "amount_skewness": moments.select("skewness"),
        "amount_kurtosis": moments.select("kurtosis"),
        "fraud_amount_gap": gaps.select("fraud_amount_gap"),
        "fraud_delay_gap": gaps.select("fraud_delay_gap"),
    }
    finding_dfs = [
        df.toDF("value").selectExpr(
            f"'{name}' AS finding", "value", f"{THRESHOLDS[name]}D AS threshold"
        )
        for name, df in metric_dfs.items()
    ]
    return union_all(*finding_dfs).withColumn(
        "flagged", is_true(expr("value > threshold"))
    )
