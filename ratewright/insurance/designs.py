"""Training tables for the frequency, severity and fraud models.

Each function takes a master table whose columns may use any of their known aliases.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log1p

from ratewright.functions import rules
from ratewright.functions.columns import finite_or_null, ratio
from ratewright.operators.encoding import FeatureLayout
from ratewright.sources import aliases
from ratewright.sources.scratch import materialize

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = ("region", "vehicle_type")

FREQUENCY_INPUTS = (
    "age",
    "vehicle_age",
    "vehicle_power",
    "bonus_malus",
    "economic_index",
)
INTERACTIONS = {
    "age_bonus_malus_interaction": "age * bonus_malus",
    "power_vehicle_age_interaction": "vehicle_power * vehicle_age",
    "bonus_malus_econ_interaction": "bonus_malus * economic_index",
}
FREQUENCY_TERMS = (*FREQUENCY_INPUTS, *INTERACTIONS)

COST_SIGNALS = (
    "claim_to_premium_ratio",
    "suspicious_delay_flag",
    "large_and_fast_flag",
)
SEVERITY_INPUTS = (
    "age",
    "vehicle_age",
    "vehicle_power",
    "bonus_malus",
    "claim_report_delay_days",
    "inflation_index",
)
SEVERITY_TERMS = (*SEVERITY_INPUTS, *COST_SIGNALS)

FRAUD_CLAIM_INPUTS = ("claim_amount", "claim_date", "claim_report_delay_days")
FRAUD_POLICY_INPUTS = ("vehicle_age", "vehicle_power", "bonus_malus", "inflation_index")
FRAUD_TERMS = (
    "claim_amount",
    "log_claim_amount",
    "claim_report_delay_days",
    "claim_month",
    "claim_weekday",
    *FRAUD_POLICY_INPUTS,
    *COST_SIGNALS,
)


@dataclass(frozen=True)
class Design:
    """Valid training `rows`, materialized because models scan them repeatedly, and their fitted feature `layout`."""

    rows: DataFrame
    layout: FeatureLayout

    @classmethod
    def of(cls, df: DataFrame, terms: tuple[str, ...]) -> "Design":
        materialized_df = materialize(df)
        return cls(
            materialized_df,
            FeatureLayout.fit(materialized_df, terms, CATEGORICAL_COLUMNS),
        )

    def encoded(self) -> DataFrame:
        """Return the rows with the categorical columns replaced by a one-hot `indicators` array."""
        return self.rows.withColumn(
            "indicators", self.layout.indicators(self.rows)
        ).drop(*CATEGORICAL_COLUMNS)


def with_frequency_terms(policy_master: DataFrame) -> DataFrame:
    """Add the interaction terms and `log_exposure`, which is 0 (one year) if the exposure is null or not positive."""
    df = aliases.standardize_columns(
        policy_master, *FREQUENCY_INPUTS, *CATEGORICAL_COLUMNS, "exposure_years"
    )
    formulas = INTERACTIONS | {
        "log_exposure": "IF(exposure_years > 0, ln(exposure_years), 0D)"
    }
    return df.withColumns({name: expr(formula) for name, formula in formulas.items()})


def frequency_design(policy_master: DataFrame) -> Design:
    """Build the design for the `claim_count` target from policies with positive exposure and no null numeric terms."""
    df = with_frequency_terms(
        aliases.standardize_columns(
            policy_master, "policy_id", "total_claims_per_policy"
        )
    )
    valid_df = df.filter(_not_null_predicate(*FREQUENCY_INPUTS)).filter(
        "exposure_years > 0"
    )
    columns = [
        "policy_id",
        "total_claims_per_policy AS claim_count",
        "log_exposure",
        *FREQUENCY_TERMS,
        *CATEGORICAL_COLUMNS,
    ]
    return Design.of(valid_df.selectExpr(*columns), FREQUENCY_TERMS)


def with_cost_signals(df: DataFrame, amount_col: str) -> DataFrame:
    """Add the claim-to-premium ratio and the two warning flags, using `amount_col` as the claim amount."""
    signals = (
        finite_or_null(ratio(amount_col, "annual_premium")),
        rules.late_report_flag(),
        rules.large_and_fast_flag(amount_col),
    )
    return df.withColumns(dict(zip(COST_SIGNALS, signals, strict=True)))


def build_severity_design(claim_master: DataFrame) -> Design:
    """Build the design from complete, positive-amount claims. Features use the initial estimate to avoid target leakage."""
    input_cols = [
        "claim_amount",
        "annual_premium",
        *SEVERITY_INPUTS,
        *CATEGORICAL_COLUMNS,
    ]
    df = aliases.standardize_columns(claim_master, *input_cols)
    estimate_col = aliases.find_column(df.columns, "reported_claim_amount")
    if estimate_col is None:
        log.warning(
            "The claims have no first estimate, so the final amount leaks into the severity features."
        )
        estimate_col = "claim_amount"
    df = with_cost_signals(
        df.filter("claim_amount > 0").filter(_not_null_predicate(*input_cols)),
        estimate_col,
    )
    valid_df = df.filter(_not_null_predicate("claim_to_premium_ratio"))
    return Design.of(
        valid_df.select(
            "claim_id", "claim_amount", *SEVERITY_TERMS, *CATEGORICAL_COLUMNS
        ),
        SEVERITY_TERMS,
    )


def build_fraud_features(claim_master: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `extra_cols`, the fraud features and the categorical columns for claims whose features are all finite."""
    input_cols = [
        *FRAUD_CLAIM_INPUTS,
        "annual_premium",
        *FRAUD_POLICY_INPUTS,
        *CATEGORICAL_COLUMNS,
    ]
    df = aliases.standardize_columns(claim_master, *extra_cols, *input_cols).filter(
        _not_null_predicate(*input_cols)
    )
    derived_cols = {
        "log_claim_amount": log1p("claim_amount"),
        "claim_month": expr("month(try_cast(claim_date AS DATE))"),
        "claim_weekday": expr("weekday(try_cast(claim_date AS DATE))"),
    }
    df = with_cost_signals(df.withColumns(derived_cols), "claim_amount")
    return df.filter(
        _not_null_predicate(*derived_cols, "claim_to_premium_ratio")
    ).select(*extra_cols, *FRAUD_TERMS, *CATEGORICAL_COLUMNS)


def build_fraud_design(claim_master: DataFrame) -> Design:
    """Build the design from labelled claims with a complete set of fraud features."""
    df = build_fraud_features(claim_master, "claim_id", "fraud_label").filter(
        _not_null_predicate("fraud_label")
    )
    return Design.of(
        df.withColumn("fraud_label", expr("int(fraud_label)")), FRAUD_TERMS
    )


def _not_null_predicate(*columns: str) -> str:
    """Build a predicate of per-column null checks, which, unlike `dropna`, is pushed down through joins to the scans."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
