"""Data quality checks for the input tables: key integrity, value ranges and overall plausibility."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, struct

from ratewright.functions.aggregates import correlation
from ratewright.functions.columns import zero_if_null
from ratewright.insurance.masters import build_policy_master
from ratewright.operators.joins import count_orphans, join_parents, union_all
from ratewright.operators.quantiles import describe

log = logging.getLogger(__name__)

# Valid value ranges. Nulls are treated as unknown and do not count as violations.
VALID_AGE = "age BETWEEN 18 AND 100"
VALID_BONUS_MALUS = "bonus_malus BETWEEN 0.5 AND 1.5"
VALID_CLAIM_AMOUNT = "claim_amount >= 0"


def check_integrity(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, regions: DataFrame
) -> DataFrame:
    """Check foreign keys, primary keys and value ranges, returning one row per check with its violation count."""
    violation_counts = [
        count_orphans(policies, customers, "customer_id").toDF("unknown_customer"),
        count_orphans(claims, policies, "policy_id").toDF("unknown_policy"),
        _count_table_violations(
            customers,
            "customer_id",
            invalid_age=VALID_AGE,
            invalid_bonus_malus=VALID_BONUS_MALUS,
        ),
        _count_table_violations(policies, "policy_id"),
        _count_table_violations(
            claims, "claim_id", negative_claim_amount=VALID_CLAIM_AMOUNT
        ),
        _count_table_violations(regions, "region"),
    ]
    checks = union_all(
        *[df.unpivot([], None, "check_name", "violations") for df in violation_counts]
    )
    return checks.withColumn("passed", expr("violations = 0"))


def _count_table_violations(df: DataFrame, key: str, **constraints: str) -> DataFrame:
    """Count duplicates of `key` and violations of each constraint in a single scan, returning one row."""
    violation_aggs = [
        expr(f"count_if(NOT ({condition})) AS {name}")
        for name, condition in constraints.items()
    ]
    counts_by_key = df.groupBy(key).agg(
        expr(f"count(*) - 1 AS duplicate_{key}"), *violation_aggs
    )
    return counts_by_key.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in counts_by_key.columns[1:]]
    )


def log_cast_failures(report: DataFrame) -> None:
    for table, column, count in report.collect():
        log.warning(
            "%d values of %s.%s do not fit its type and were read as null.",
            count,
            table,
            column,
        )


def log_integrity_violations(report: DataFrame) -> None:
    for check in report.filter("NOT passed").collect():
        log.warning(
            "Integrity check %s failed for %d rows.", check.check_name, check.violations
        )


def check_plausibility(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return one row of standard actuarial metrics for sanity-checking the input data."""
    amount_stats = describe(
        claims,
        "claim_amount",
        "amount_",
        also=[zero_if_null(avg("fraud_label")).alias("fraud_rate")],
    )
    power_amount_corr = join_parents(claims, policies, "policy_id").agg(
        correlation("vehicle_power", "claim_amount")
    )
    policy_stats = build_policy_master(policies, claims, customers).agg(
        struct(
            avg("total_claims_per_policy").alias("avg_claims_per_policy"),
            correlation("bonus_malus", "total_claims_per_policy").alias(
                "bonus_malus_claims_corr"
            ),
        )
    )
    metrics = amount_stats.withColumns(
        {
            "power_amount_corr": power_amount_corr.scalar(),
            "policies": policy_stats.scalar(),
        }
    )
    return metrics.select("*", "policies.*").drop("policies")
