"""The policy-level modelling dataset, built from any feed of policies and claims.

Key names and schemas vary between feeds, so each step uses the available columns
and falls back to an explicit default.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    expr,
    isnotnull,
    isnull,
    lit,
    log1p,
    when,
)

from ratewright.functions import rules
from ratewright.functions.columns import (
    clip,
    to_indicator,
    named,
    zero_if_null,
    ratio_or_zero,
)
from ratewright.functions.parsing import parse_strict
from ratewright.operators.cleaning import fill_missing, compute_imputation_stats
from ratewright.operators.encoding import FeatureLayout, text_columns
from ratewright.operators.joins import frequent_keys, lookup
from ratewright.operators.ordering import with_surrogate_key
from ratewright.operators.quantiles import quantile
from ratewright.operators.sampling import SEED, with_random_parent
from ratewright.sources import aliases
from ratewright.sources.scratch import materialize

DEFAULT_PREMIUM = 1000.0

# Policy-level thresholds: a report is suspicious after 30 days and fast within 7; amounts in the top decile are large.
SUSPICIOUS_DELAY_DAYS = 30
FAST_REPORT_DAYS = 7
LARGE_CLAIM_QUANTILE = 0.9

# Without labels, a policy counts as fraudulent if `large_and_fast_flag` is set or its claim-to-premium ratio exceeds this.
FRAUD_RULE_RATIO = 3

# The (start, end) date columns used to compute `days_to_report`, in order of preference.
DELAY_DATE_PAIRS = (
    ("incident_date", "claim_report_date"),
    ("policy_start_date", "claim_date"),
)

TARGETS = ("number_of_claims", "claim_amount", "fraud_label")
CLAIM_FEATURES = (
    "claim_to_premium_ratio",
    "log_claim_amount",
    "days_to_report",
    "suspicious_delay_flag",
    "large_and_fast_flag",
)

# Excluded to avoid target leakage: this column is the product of two targets.
NON_FEATURE_COLUMNS = ("total_claim_amount",)


@dataclass(frozen=True)
class Preparation:
    """Preprocessing parameters fitted on one feed and reused to build the same features for another portfolio.

    Holds the premium column name, the imputation values and the large-claim threshold.
    """

    premium: str
    fills: Mapping[str, object]
    large_amount: float | None


@dataclass(frozen=True)
class ModelingDataset:
    """Preprocessed `rows` with their policy key name, preprocessing parameters and a table of all categorical levels."""

    rows: DataFrame
    key: str
    preparation: Preparation
    levels: DataFrame

    @property
    def premium(self) -> str:
        return self.preparation.premium

    def layout(self, exclude: Sequence[str] = ()) -> FeatureLayout:
        """Fit the batch models' feature layout: all non-excluded numeric, boolean and one-hot encoded string columns."""
        excluded_cols = (self.key, *TARGETS, *NON_FEATURE_COLUMNS, *exclude)
        categorical_cols = text_columns(self.rows, excluded_cols)
        numeric_cols = [
            name
            for name in self.rows.columns
            if name not in excluded_cols and name not in categorical_cols
        ]
        return FeatureLayout.fit(self.levels, numeric_cols, categorical_cols)


def build_dataset(
    policies: DataFrame, claims: DataFrame, as_of: date = rules.AS_OF
) -> ModelingDataset:
    """Aggregate claims per distinct policy row, impute missing values and add the engineered features."""
    joined_df, key, premium_col = _join_policies_and_claims(policies, claims)
    joined_df, excluded_cols = materialize(joined_df), [key, "number_of_claims"]
    impute_cols = [
        name
        for name in joined_df.columns
        if name not in (*excluded_cols, "claim_amount", "total_claim_amount")
    ]
    stats = compute_imputation_stats(
        joined_df,
        impute_cols,
        {"_large": quantile("claim_amount", LARGE_CLAIM_QUANTILE)},
    )
    df = _with_vehicle_age(fill_missing(joined_df, stats.fills, excluded_cols), as_of)
    fill_values = stats.fills
    if "vehicle_year" in df.columns:
        fill_values = fill_values | compute_imputation_stats(df, ["vehicle_age"]).fills
    preparation = Preparation(premium_col, fill_values, stats.quantiles["_large"])
    df = _with_features(df, preparation)
    if "fraud_label" not in df.columns:
        fraud_condition = expr(
            f"large_and_fast_flag = 1 OR claim_to_premium_ratio > {FRAUD_RULE_RATIO}"
        )
        df = df.withColumn("fraud_label", to_indicator(fraud_condition))
    return ModelingDataset(df, key, preparation, stats.distinct)


def apply_preparation(
    preparation: Preparation,
    policies: DataFrame,
    claims: DataFrame,
    as_of: date = rules.AS_OF,
) -> ModelingDataset:
    """Preprocess a new portfolio with previously fitted parameters, so that no row depends on its other policies."""
    joined_df, key, premium_col = _join_policies_and_claims(policies, claims)
    joined_df = joined_df.withColumn(preparation.premium, named(premium_col))
    df = _with_vehicle_age(
        fill_missing(joined_df, preparation.fills, [key, "number_of_claims"]), as_of
    )
    return ModelingDataset(_with_features(df, preparation), key, preparation, df)


def _join_policies_and_claims(
    policies: DataFrame, claims: DataFrame
) -> tuple[DataFrame, str, str]:
    """Return the distinct policies joined to their claim aggregates, plus the key and premium column names."""
    policies, claims, key = align_keys(policies, claims)
    if aliases.find_column(policies.columns, "annual_premium") is None:
        policies = policies.withColumn("annual_premium", lit(DEFAULT_PREMIUM))
    premium_col = aliases.require_column(policies, "annual_premium")
    return (
        _with_claim_summary(policies, claims, key).drop("customer_id"),
        key,
        premium_col,
    )


def align_keys(
    policies: DataFrame, claims: DataFrame, seed: int = SEED
) -> tuple[DataFrame, DataFrame, str]:
    """Align both feeds on one join key. If the column is missing, policies get a surrogate key and claims a random policy."""
    key = aliases.find_column(policies.columns, "policy_id")
    foreign_key = aliases.find_column(claims.columns, "policy_id")
    if key is None:
        policies = materialize(with_surrogate_key(policies, "policy_id"))
        key = "policy_id"
    if foreign_key is None:
        return policies, with_random_parent(claims, policies, key, key, seed), key
    cast_key = named(foreign_key).try_cast(policies.schema[key].dataType)
    return policies, claims.withColumn(key, cast_key), key


def assign_unkeyed_claims(
    claims: DataFrame, policies: DataFrame, output_col: str, seed: int = SEED
) -> DataFrame:
    """Add `output_col` with each claim's policy key, falling back to a random policy's key where it is null."""
    key = aliases.require_column(policies, "policy_id")
    foreign_key = aliases.require_column(claims, "policy_id")
    keyed_df = claims.filter(isnotnull(foreign_key)).withColumn(
        output_col, col(foreign_key)
    )
    return keyed_df.unionByName(
        with_random_parent(
            claims.filter(isnull(foreign_key)), policies, key, output_col, seed
        )
    )


def _with_vehicle_age(df: DataFrame, as_of: date) -> DataFrame:
    if "vehicle_year" in df.columns:
        return df.withColumn("vehicle_age", clip(as_of.year - _model_year(df), 0.0))
    return df if "vehicle_age" in df.columns else df.withColumn("vehicle_age", lit(0.0))


def _with_features(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Add the claim-to-premium ratio, log amount, days to report and two warning flags, then drop the date columns."""
    df = df.withColumns(
        {
            "vehicle_age": coalesce(
                "vehicle_age", lit(preparation.fills.get("vehicle_age"))
            ),
            "claim_to_premium_ratio": ratio_or_zero(
                "claim_amount", preparation.premium
            ),
            "log_claim_amount": log1p(clip("claim_amount", 0.0)),
            "days_to_report": _days_to_report(df),
        }
    )
    amount_threshold = preparation.large_amount
    flags = {
        "suspicious_delay_flag": rules.late_report_flag(
            "days_to_report", SUSPICIOUS_DELAY_DAYS
        ),
        "large_and_fast_flag": rules.large_and_fast_flag(
            "claim_amount", "days_to_report", amount_threshold, FAST_REPORT_DAYS
        ),
    }
    date_cols = [
        name for name, dtype in df.dtypes if dtype.startswith(("date", "timestamp"))
    ]
    return df.withColumns(flags).drop(
        "vehicle_year", *date_cols, *sum(DELAY_DATE_PAIRS, ())
    )


def _with_claim_summary(policies: DataFrame, claims: DataFrame, key: str) -> DataFrame:
    amount_expr = "double(claim_amount)" if "claim_amount" in claims.columns else "0D"
    totals = {
        "number_of_claims": (
            "count(claim_id)" if "claim_id" in claims.columns else "count(*)"
        ),
        "total_claim_amount": f"sum({amount_expr})",
        "claim_amount": f"avg({amount_expr})",
    }
    max_agg_cols = ["fraud_label", "claim_date", "incident_date", "claim_report_date"]
    aggregates = totals | {
        name: f"max({name})" for name in max_agg_cols if name in claims.columns
    }
    summary = claims.groupBy(key).agg(
        *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )
    # Unless the key is skewed, repartition by it so that deduplication and the join share one shuffle.
    hot_keys = frequent_keys(policies, key)
    distinct_policies = (policies if hot_keys else policies.repartition(key)).distinct()
    return lookup(
        distinct_policies, summary, key, hot=hot_keys, has_copies=True
    ).fillna(0, list(totals))


def _model_year(df: DataFrame) -> Column:
    if "vehicle_year" not in text_columns(df):
        return expr("double(vehicle_year)")
    return when(
        col("vehicle_year").rlike(r"\A[0-9]+\z"),
        expr("try_cast(vehicle_year AS DOUBLE)"),
    )


def _days_to_report(df: DataFrame) -> Column:
    def as_date(name: str) -> Column:
        return (
            parse_strict(col(name), "date") if name in text_columns(df) else col(name)
        )

    for start_col, end_col in DELAY_DATE_PAIRS:
        if start_col in df.columns and end_col in df.columns:
            return zero_if_null(date_diff(as_date(end_col), as_date(start_col)))
    return lit(0)
