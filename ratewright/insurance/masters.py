"""Policy and claim master tables, the inputs to all analyses and models."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from ratewright.functions import rules
from ratewright.functions.aggregates import total
from ratewright.functions.columns import zero_if_null, ratio
from ratewright.operators.joins import (
    KeyFractions,
    broadcast_if_small,
    find_skewed_keys,
    lookup,
    shuffle_if_large,
)
from ratewright.operators.quantiles import describe

CLAIM_TOTALS = {
    "total_claims_per_policy": "count(*)",
    "total_claim_amount_per_policy": "sum(claim_amount)",
    "average_claim_amount_per_policy": "avg(claim_amount)",
    "fraud_count_per_policy": "sum(fraud_label)",
}


def deduplicate_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate by `claim_id`. Reloaded claims are identical rows, so it does not matter which one is kept."""
    return claims.dropDuplicates(["claim_id"])


def with_claim_totals(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Add claim totals (0 if there are no claims) and `loss_ratio` to each policy.

    Claims are aggregated before the join, so a policy with millions of claims contributes only one row to it.
    """
    return with_precomputed_totals(policies, aggregate_claim_totals(claims))


def aggregate_claim_totals(claims: DataFrame) -> DataFrame:
    """Aggregate claim totals for each `policy_id` that has claims."""
    if "fraud_label" not in claims.columns:
        claims = claims.withColumn("fraud_label", lit(None).cast("int"))
    return claims.groupBy("policy_id").agg(
        *[expr(f"{sql} AS {name}") for name, sql in CLAIM_TOTALS.items()]
    )


def with_precomputed_totals(policies: DataFrame, totals: DataFrame) -> DataFrame:
    """Like `with_claim_totals`, but join pre-aggregated totals."""
    joined_df = lookup(policies, totals, "policy_id").fillna(0, list(CLAIM_TOTALS))
    return joined_df.withColumn(
        "loss_ratio", ratio("total_claim_amount_per_policy", "annual_premium")
    )


def with_exposure(policies: DataFrame) -> DataFrame:
    """Add `exposure_years`. A feed without policy durations is expected to provide its own exposure column."""
    if "policy_duration_months" not in policies.columns:
        return policies
    return policies.withColumn("exposure_years", rules.exposure_years())


def with_customers(policies: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup(
        policies, customers, "customer_id", hot=_find_hot_customers(policies, customers)
    )


def with_regions(df: DataFrame, regions: DataFrame | None) -> DataFrame:
    return df if regions is None else lookup(df, broadcast_if_small(regions), "region")


def build_policy_master(
    policies: DataFrame,
    claims: DataFrame,
    customers: DataFrame | None = None,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Build one row per policy with claim totals, loss ratio and exposure, skipping joins for omitted lookup tables."""
    master = with_claim_totals(policies, shuffle_if_large(claims))
    if customers is not None:
        master = lookup(
            master,
            shuffle_if_large(customers),
            "customer_id",
            hot=_find_hot_customers(policies, customers),
        )
    master, derived_cols = with_regions(master, regions), [*CLAIM_TOTALS, "loss_ratio"]
    return with_exposure(
        master.select(
            *[name for name in master.columns if name not in derived_cols],
            *derived_cols,
        )
    )


def build_claim_master(
    claims: DataFrame,
    policies: DataFrame,
    customers: DataFrame | None,
    regions: DataFrame | None = None,
    each_once: bool = False,
) -> DataFrame:
    """Join claims to their policy, customer and region, and add the claim-to-premium ratio and a late-report flag.

    Set `each_once` to deduplicate claims. `customers` can be None if `policies` already has the customer columns.
    """
    hot_policies = find_skewed_keys(claims, policies, "policy_id")
    master = deduplicate_claims(claims) if each_once else claims
    master = lookup(
        master,
        shuffle_if_large(policies),
        "policy_id",
        hot=hot_policies,
        has_copies=not each_once,
    )
    if customers is not None:
        hot_customers = _find_hot_customers(policies, customers, hot_policies)
        master = lookup(
            master,
            shuffle_if_large(customers),
            "customer_id",
            hot=hot_customers,
            has_copies=not each_once,
        )
    return with_regions(master, regions).withColumns(
        {
            "claim_to_premium_ratio": ratio("claim_amount", "annual_premium"),
            "delay_flag": rules.late_report_flag(),
        }
    )


def _find_hot_customers(
    policies: DataFrame, customers: DataFrame, hot_policies: KeyFractions | None = None
) -> KeyFractions:
    """Find skewed customer keys: fleet accounts with many policies, and holders of `hot_policies` (None if unknown)."""
    key_fractions = Counter(find_skewed_keys(policies, customers, "customer_id"))
    if hot_policies:
        policyholders = policies.filter(col("policy_id").isin(*hot_policies)).select(
            "policy_id", "customer_id"
        )
        customer_by_policy = dict(policyholders.collect())
        for policy_id, fraction in hot_policies.items():
            key_fractions[customer_by_policy.get(policy_id)] += fraction
    return key_fractions


def summarize(policy_master: DataFrame, claim_master: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts, mean claims per policy, fraud rate and loss ratio statistics."""
    policy_aggs = [
        count("*").alias("policy_rows"),
        zero_if_null(avg("total_claims_per_policy")).alias("avg_claims_per_policy"),
    ]
    summary = describe(policy_master, "loss_ratio", "loss_ratio_", also=policy_aggs)
    return summary.select(
        "policy_rows",
        claim_master.agg(count("*")).scalar().alias("claim_rows"),
        "avg_claims_per_policy",
        claim_master.agg(zero_if_null(avg("fraud_label"))).scalar().alias("fraud_rate"),
        *summary.columns[len(policy_aggs) :],
    )


def aggregate_regional_losses(policy_master: DataFrame) -> DataFrame:
    """Aggregate policy, claim and fraud counts, premium and losses for each non-null region."""
    return (
        policy_master.filter("region IS NOT NULL")
        .groupBy("region")
        .agg(
            count("*").alias("policy_count"),
            F.sum("total_claims_per_policy").alias("claim_count"),
            F.sum("fraud_count_per_policy").alias("fraud_count"),
            total("annual_premium").alias("total_premium"),
            F.sum("total_claim_amount_per_policy").alias("total_loss"),
            avg("loss_ratio").alias("avg_loss_ratio"),
        )
    )
