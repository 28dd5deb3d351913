"""Rule-based jobs for policies and claims: tariffs, coverage periods, claim history and rule scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, date_diff, expr

from ratewright.functions import rules
from ratewright.functions.columns import clip, ratio
from ratewright.insurance import masters
from ratewright.insurance.fraud import TARGET_FRAUD_RATE, calibrate_scores
from ratewright.operators.ordering import repeat_rows, with_number_in_group
from ratewright.sources.readers import Sources


def policy_tariff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each policy's tariff premium and tariff claim frequency from the rate card."""
    sources = Sources(spark, source_dir)
    return masters.with_regions(
        masters.with_customers(sources.policies, sources.customers), sources.regions
    ).select(
        "policy_id",
        rules.tariff_premium().alias("tariff_premium"),
        rules.tariff_frequency().alias("tariff_frequency"),
    )


def claim_rule_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each claim's rule-based severity scale, injury and police report probabilities, and fraud score."""
    return _read_claim_master(spark, source_dir).select(
        "claim_id",
        rules.severity_scale().alias("severity_scale"),
        rules.injury_probability().alias("injury_probability"),
        rules.police_report_probability().alias("police_report_probability"),
        rules.fraud_score().alias("fraud_score"),
    )


def fraud_rate_calibration(
    spark: SparkSession, source_dir: str, *, target: float = TARGET_FRAUD_RATE
) -> DataFrame:
    """Shift the rule-based fraud scores so that their mean matches the target rate."""
    return calibrate_scores(_read_claim_master(spark, source_dir), target)


def coverage_periods(
    spark: SparkSession, source_dir: str, *, as_of: date = rules.AS_OF
) -> DataFrame:
    """Compute each policy's coverage period up to `as_of` and count the claims inside and outside it."""
    sources = Sources(spark, source_dir)
    periods = sources.policies.select(
        "policy_id",
        "policy_start_date",
        rules.coverage_end(as_of).alias("coverage_end"),
    )
    # Pre-aggregate by day to limit join skew: even a blanket policy then has at most one row per date.
    daily_counts = (
        sources.claims.filter("claim_date IS NOT NULL")
        .groupBy("policy_id", "claim_date")
        .count()
    )
    is_covered = "claim_date BETWEEN policy_start_date AND coverage_end"
    claim_counts = (
        periods.join(daily_counts, "policy_id", "left")
        .groupBy(*periods.columns)
        .agg(
            expr(f"sum(IF({is_covered}, count, 0)) AS claims_inside"),
            expr(
                f"sum(IF(coverage_end IS NOT NULL AND NOT {is_covered}, count, 0)) AS claims_outside"
            ),
        )
    )
    covered_days = clip(date_diff("coverage_end", "policy_start_date"), 1).alias(
        "covered_days"
    )
    return claim_counts.select(
        "policy_id", "coverage_end", covered_days, "claims_inside", "claims_outside"
    )


def previous_claim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each claim, count the previous claims on the same policy. Null claim dates sort last."""
    claims_df = Sources(spark, source_dir).claims.select(
        "claim_id", "policy_id", "claim_date"
    )
    order_by = [asc_nulls_last("claim_date"), "claim_id"]
    return with_number_in_group(
        claims_df, "policy_id", order_by, "number_of_previous_claims"
    )


def policy_claim_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode policy-level claim counts into one row per claim, each with the policy's average claim amount."""
    base_columns = ("book_policy_id", "region", "claim_count")
    loss_column = "total_claim_amount_per_policy"
    book_df = Sources(spark, source_dir).book_with(*base_columns, loss_column)
    average_amount = ratio(loss_column, "claim_count").alias("average_claim_amount")
    claims_df = repeat_rows(
        book_df.select(*base_columns, average_amount), "claim_count", "claim_number"
    )
    return claims_df.select(
        "book_policy_id", "claim_number", "region", "average_claim_amount"
    )


def _read_claim_master(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = Sources(spark, source_dir)
    tables = sources.claims, sources.policies, sources.customers, sources.regions
    return masters.build_claim_master(*tables, each_once=True)
