"""Fitting, scoring and evaluation of the claim frequency and claim severity models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from ratewright.functions import aggregates
from ratewright.functions.columns import clip, is_true, zero_if_null
from ratewright.insurance import designs
from ratewright.insurance.studies import THRESHOLDS
from ratewright.models.linear import LinearModel
from ratewright.models.newton import GAMMA, POISSON
from ratewright.operators.encoding import FeatureLayout
from ratewright.operators.histograms import histograms
from ratewright.sources import aliases

# Lower bounds that avoid taking the log of a zero prediction or dividing by a zero amount.
MIN_PREDICTION = 1e-9
MIN_AMOUNT = 1e-6

RESIDUAL_BINS = 30


def fit_frequency(df: DataFrame, layout: FeatureLayout) -> LinearModel:
    """Fit a Poisson regression of the claim count, with log exposure as the offset."""
    return LinearModel.fit(df, POISSON, layout, "claim_count", offset="log_exposure")


def fit_severity(df: DataFrame, layout: FeatureLayout) -> LinearModel:
    """Fit a gamma regression of the claim amount, with a log link."""
    return LinearModel.fit(df, GAMMA, layout, "claim_amount")


def with_expected_frequency(
    policy_master_df: DataFrame, model: LinearModel
) -> DataFrame:
    """Add `expected_claim_frequency`, the number of claims to expect over the policy's exposure."""
    features_df = designs.with_frequency_terms(policy_master_df)
    scored_df = _with_prediction(
        features_df, "expected_claim_frequency", model.predict(offset="log_exposure")
    )
    return scored_df.drop("log_exposure", *designs.INTERACTIONS)


def with_expected_severity(
    policy_master_df: DataFrame, model: LinearModel
) -> DataFrame:
    """Add `expected_claim_severity`, the expected cost of a future claim.

    The report delay and initial estimate of a future claim are unknown, so they default to 0 unless
    the input already has a delay column or a previous expected severity.
    """
    input_columns = policy_master_df.columns
    missing_columns = [
        name
        for name in ("claim_report_delay_days", "expected_claim_severity")
        if not aliases.find_column(input_columns, name)
    ]
    features_df = policy_master_df.withColumns(dict.fromkeys(missing_columns, lit(0)))
    features_df = aliases.standardize_columns(
        features_df,
        "annual_premium",
        *designs.SEVERITY_INPUTS,
        *designs.CATEGORICAL_COLUMNS,
    )
    features_df = designs.with_cost_signals(features_df, "expected_claim_severity")
    features_df = features_df.withColumn(
        "claim_to_premium_ratio", zero_if_null("claim_to_premium_ratio")
    )
    scored_df = _with_prediction(
        features_df, "expected_claim_severity", model.predict()
    )
    return scored_df.drop(
        *[
            name
            for name in ("claim_report_delay_days", *designs.COST_SIGNALS)
            if name not in input_columns
        ]
    )


def _with_prediction(df: DataFrame, output_col: str, prediction: Column) -> DataFrame:
    """Add the prediction, clipped below at `MIN_PREDICTION`. Uses two steps to avoid evaluating the model twice."""
    return df.withColumn(output_col, prediction).withColumn(
        output_col, clip(output_col, MIN_PREDICTION)
    )


def with_residuals(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add `expected_amount` and `residual` (actual minus expected) to a DataFrame of severity features."""
    scored_df = df.withColumn("expected_amount", model.predict())
    return scored_df.withColumn("residual", expr("claim_amount - expected_amount"))


def compute_frequency_metrics(
    df: DataFrame,
    actual_col: str = "claim_count",
    predicted_col: str = "expected_claims",
) -> DataFrame:
    """Return one row with the MAE, RMSE and Poisson deviance, and an overdispersion flag for the actual counts."""
    df = df.dropna(subset=[actual_col, predicted_col]).withColumn(
        predicted_col, clip(predicted_col, MIN_PREDICTION)
    )
    metrics_df = df.agg(
        count("*").alias("policy_count"),
        *aggregates.prediction_errors(actual_col, predicted_col),
        aggregates.poisson_deviance(actual_col, predicted_col).alias(
            "poisson_deviance"
        ),
        aggregates.dispersion(actual_col).alias("dispersion"),
    )
    return metrics_df.withColumn(
        "overdispersed", is_true(col("dispersion") > THRESHOLDS["dispersion"])
    )


def compute_severity_metrics(
    df: DataFrame,
    actual_col: str = "claim_amount",
    predicted_col: str = "expected_amount",
    count_col: str = "claim_count",
) -> DataFrame:
    """Return one row with the MAE, RMSE and MAPE, and the mean predicted and actual amounts."""
    return df.dropna(subset=[actual_col, predicted_col]).agg(
        count("*").alias(count_col),
        *aggregates.prediction_errors(actual_col, predicted_col),
        expr(
            f"100 * avg(abs({actual_col} - {predicted_col}) / greatest({actual_col}, {MIN_AMOUNT}D)) AS mape"
        ),
        avg(predicted_col).alias("predicted_mean"),
        avg(actual_col).alias("actual_mean"),
    )


def summarize_residual_tails(residuals_df: DataFrame) -> DataFrame:
    """Return one row with residual RMSE, skewness and kurtosis, and a heavy-tail flag for unexplained large losses."""
    metrics_df = residuals_df.agg(
        count("*").alias("claim_count"),
        aggregates.root_mean_square("residual").alias("rmse"),
        *aggregates.skewness_and_kurtosis("residual"),
    )
    return metrics_df.withColumn(
        "heavy_tailed", is_true(col("kurtosis") > THRESHOLDS["amount_kurtosis"])
    )


def compute_residual_histogram(residuals_df: DataFrame) -> DataFrame:
    return histograms(residuals_df, {"residual": RESIDUAL_BINS}, "claim_count")
