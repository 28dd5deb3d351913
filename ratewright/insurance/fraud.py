"""Fraud scoring with calibrated rules or logistic regression, and feature selection for dependence plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from ratewright.functions import rules
from ratewright.functions.columns import clip
from ratewright.models.linear import LinearModel
from ratewright.models.newton import LOGISTIC
from ratewright.operators.calibration import find_shift
from ratewright.operators.encoding import FeatureLayout
from ratewright.sources.scratch import materialize

# Rule scores are shifted to the target mean and clipped at the ceiling. The shift is found by bisecting the interval.
TARGET_FRAUD_RATE = 0.05
SHIFT_INTERVAL = (-0.25, 0.08)
SHIFT_BISECTION_STEPS = 25
SCORE_CEILING = 0.4

LOGISTIC_PENALTY = 1.0

# Investigators always want to see these features; the remaining slots are filled by feature importance.
KEY_FEATURES = (
    "claim_amount",
    "claim_to_premium_ratio",
    "suspicious_delay_flag",
    "vehicle_age",
)
NUM_DEPENDENCE_FEATURES = 5


def calibrate_scores(
    claim_master: DataFrame, target_rate: float = TARGET_FRAUD_RATE
) -> DataFrame:
    """Return each claim's rule-based `fraud_score`, the global `shift` and the resulting `calibrated_score`."""
    scores = materialize(
        claim_master.select(
            "claim_id", rules.fraud_score().alias("fraud_score")
        ).dropna()
    )
    shift = find_shift(
        scores,
        "fraud_score",
        target_rate,
        SCORE_CEILING,
        SHIFT_INTERVAL,
        SHIFT_BISECTION_STEPS,
    )
    calibrated_score = clip(col("fraud_score") + shift, 0.0, SCORE_CEILING)
    return scores.withColumns(
        {"shift": lit(shift), "calibrated_score": calibrated_score}
    )


def to_training_examples(
    df: DataFrame, layout: FeatureLayout, key: str = "claim_id"
) -> DataFrame:
    """Convert labelled rows to the (id, features, label) schema used for class balancing and training."""
    return df.select(key, layout.features(df), expr("int(fraud_label)")).toDF(
        "id", "features", "label"
    )


def fit_logistic(
    df: DataFrame,
    layout: FeatureLayout,
    label_col: str,
    features_col: str | None = None,
) -> LinearModel | None:
    """Fit an L2-penalised logistic regression with balanced class weights. Return None if there is only one class."""
    row_count, fraud_count = df.selectExpr(
        "count(*)", f"count_if({label_col} = 1)"
    ).collect()[0]
    if fraud_count in (0, row_count):
        return None
    weight = when(col(label_col) == 1, row_count / (2 * fraud_count)).otherwise(
        row_count / (2 * (row_count - fraud_count))
    )
    return LinearModel.fit(
        df,
        LOGISTIC,
        layout,
        label_col,
        weight=weight,
        features=features_col,
        penalty=LOGISTIC_PENALTY,
    )


def select_dependence_features(ranked_features: Sequence[str]) -> list[str]:
    """Select features for dependence plots: key features first, then the rest in order of importance."""
    preferred = [name for name in KEY_FEATURES if name in ranked_features]
    return [*preferred, *(name for name in ranked_features if name not in preferred)][
        :NUM_DEPENDENCE_FEATURES
    ]
