"""Streaming claim jobs. Each processes the available input files and returns its output table.

Rerun a job with the same `output_dir` to resume from its checkpoint, or pass a trigger
`interval` such as "1 minute" to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratewright.functions.columns import ratio, ratio_or_zero, utc_date
from ratewright.functions.rules import ALERT_PROBABILITY
from ratewright.insurance import designs, masters, quality
from ratewright.operators.joins import find_skewed_keys, lookup, prefilter_by_keys
from ratewright.plans.fraud import read_forest
from ratewright.sources import storage
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources
from ratewright.sources.tables import Table
from ratewright.streaming.feed import MicroBatch, consume_feed, read_feed

CLAIM_FACTS = ("policy_id", "claim_date", "claim_amount", "claim_report_delay_days")
POLICY_FACTS = ("customer_id", "vehicle_type", "annual_premium")
CUSTOMER_FACTS = ("region", "bonus_malus")

ENRICHED_COLUMNS = (
    "claim_id",
    "policy_id",
    "claim_date",
    "claim_amount",
    "customer_id",
    "vehicle_type",
    "annual_premium",
    "region",
    "bonus_malus",
    "fraud_rate_region",
    "claim_to_premium_ratio",
    "delay_flag",
)

# SQL expressions for a claim's contribution to each of its policy's running totals.
POLICY_SUMS = {
    "total_claims_per_policy": "1L",
    "total_claim_amount_per_policy": "coalesce(claim_amount, 0D)",
    "claims_with_amount": "bigint(claim_amount IS NOT NULL)",
    "fraud_count_per_policy": "bigint(coalesce(fraud_label, 0))",
}

# SQL predicates that identify invalid claim updates, keyed by failure reason.
UPDATE_FAULTS = {
    "unknown_policy": "has_policy IS NULL",
    "negative_amount": f"({quality.VALID_CLAIM_AMOUNT}) IS FALSE",
}


def stream_claim_enrichment(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich incoming claims with policy, customer and regional risk data, and append them to the output table."""
    enriched = Outputs(spark, output_dir).table("enriched_claims")

    def process_batch(batch: MicroBatch) -> None:
        sources = Sources(spark, source_dir)
        master = masters.with_regions(
            _with_policy_and_customer(batch.new, sources), sources.regions
        )
        enriched.add(master.select(*ENRICHED_COLUMNS), batch.version)

    consume_feed(
        read_feed(spark, source_dir, "claims"),
        "claim_id",
        CLAIM_FACTS,
        _checkpoint_outputs(enriched),
        process_batch,
        interval,
    )
    return enriched.read()


def stream_policy_totals(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each policy's running claim count, cost and fraud count, upserting the policies that change."""
    totals = Outputs(spark, output_dir).table("running_policy_totals", key="policy_id")

    def process_batch(batch: MicroBatch) -> None:
        claims = batch.new.filter("policy_id IS NOT NULL")
        increment_exprs = [f"{sql} AS {name}" for name, sql in POLICY_SUMS.items()]
        subtotals = claims.selectExpr(
            "policy_id", *increment_exprs, "claim_date AS last_claim_date"
        )
        if totals.exists():
            batch_keys = claims.select("policy_id").distinct()
            existing = totals.read(
                lambda df: prefilter_by_keys(df, claims, "policy_id")
            )
            subtotals = subtotals.union(
                existing.join(batch_keys, "policy_id", "left_semi").select(
                    subtotals.columns
                )
            )
        merged = subtotals.groupBy("policy_id").agg(
            *[F.sum(name).alias(name) for name in POLICY_SUMS],
            F.max("last_claim_date").alias("last_claim_date"),
        )
        average = ratio_or_zero("total_claim_amount_per_policy", "claims_with_amount")
        totals.add(
            merged.withColumn("average_claim_amount_per_policy", average), batch.version
        )

    columns = ["policy_id", "claim_date", "claim_amount", "fraud_label"]
    consume_feed(
        read_feed(spark, source_dir, "claims"),
        "claim_id",
        columns,
        _checkpoint_outputs(totals),
        process_batch,
        interval,
    )
    return totals.read().select("policy_id", *masters.CLAIM_TOTALS, "last_claim_date")


def stream_monthly_fraud_rate(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the fraud rate by region and accident month. Late-arriving claims count toward their accident month."""
    rates = Outputs(spark, output_dir).table("monthly_fraud_rates")

    def process_batch(batch: MicroBatch) -> None:
        claims = _with_policy_and_customer(batch.new, Sources(spark, source_dir))
        counts = claims.filter(
            "region IS NOT NULL AND claim_date IS NOT NULL"
        ).selectExpr(
            "region",
            "trunc(claim_date, 'month') AS claim_month",
            "1 AS claim_count",
            "int(fraud_label <=> 1) AS fraud_count",
            "int(fraud_label IS NOT NULL) AS labelled_count",
        )
        merged = _merge_counts(rates, counts, "region", "claim_month")
        rates.replace(
            merged.withColumn("fraud_rate", ratio("fraud_count", "labelled_count")),
            batch.version,
        )

    columns = [*CLAIM_FACTS, "fraud_label"]
    consume_feed(
        read_feed(spark, source_dir, "claims"),
        "claim_id",
        columns,
        _checkpoint_outputs(rates),
        process_batch,
        interval,
    )
    return rates.read().drop("labelled_count")


def stream_claim_checks(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming claim updates, record invalid ones with their failure reasons, and count daily violations."""
    outputs = Outputs(spark, output_dir)
    daily = outputs.table("daily_update_checks")
    failures = outputs.table("failed_updates")

    def process_batch(batch: MicroBatch) -> None:
        invalid_updates = failures.add(
            _find_invalid_updates(batch.new, Sources(spark, source_dir)), batch.version
        )
        violation_exprs = [
            f"int(array_contains(reasons, '{name}')) AS {name}"
            for name in UPDATE_FAULTS
        ]
        count_exprs = [
            "int(is_new) AS update_count",
            "deliveries - int(is_new) AS repeated_rows",
        ]
        counts = batch.records.selectExpr("changed_at", *count_exprs).unionByName(
            invalid_updates.selectExpr("changed_at", *violation_exprs),
            allowMissingColumns=True,
        )
        counts = counts.fillna(0).select(
            utc_date("changed_at").alias("change_day"), *counts.columns[1:]
        )
        daily.replace(_merge_counts(daily, counts, "change_day"), batch.version)

    columns = ["changed_at", "claim_id", "policy_id", "claim_amount"]
    consume_feed(
        read_feed(spark, source_dir, "claim_updates"),
        "update_id",
        columns,
        _checkpoint_outputs(daily),
        process_batch,
        interval,
    )
    return daily.read()


def stream_fraud_alerts(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
    threshold: float = ALERT_PROBABILITY,
) -> DataFrame:
    """Score incoming claim updates with the saved forest model and append alerts for those at or above `threshold`."""
    alerts = Outputs(spark, output_dir).table("fraud_alerts")
    forest = read_forest(spark, model_dir or source_dir)
    id_columns = ["update_id", "claim_id"]

    def process_batch(batch: MicroBatch) -> None:
        master = _with_policy_and_customer(
            batch.new, Sources(spark, source_dir), *designs.FRAUD_POLICY_INPUTS
        )
        features = designs.build_fraud_features(master, *id_columns)
        alerts.add(
            forest.score(features, id_columns).filter(
                col("fraud_probability") >= threshold
            ),
            batch.version,
        )

    columns = ["claim_id", *CLAIM_FACTS]
    consume_feed(
        read_feed(spark, source_dir, "claim_updates"),
        "update_id",
        columns,
        _checkpoint_outputs(alerts),
        process_batch,
        interval,
    )
    return alerts.read()


def _checkpoint_outputs(table: Table) -> Outputs:
    """Return the stream's checkpoint location, nested in its sink table so both are moved or deleted together."""
    return Outputs(table.spark, storage.join(table.path, "progress"))


def _with_policy_and_customer(
    claims: DataFrame, sources: Sources, *extra_columns: str
) -> DataFrame:
    """Join policy and customer columns onto `claims`.

    For a small batch, the large tables are pruned to the required keys and columns instead of being shuffled.
    """
    required = {*POLICY_FACTS, *CUSTOMER_FACTS, *extra_columns}

    def prune(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        return prefilter_by_keys(
            df.select(
                *[name for name in df.columns if name == key or name in required]
            ),
            keys_df,
            key,
        )

    policies = prune(sources.policies, claims, "policy_id")
    return masters.build_claim_master(
        claims, policies, prune(sources.customers, policies, "customer_id")
    )


def _find_invalid_updates(updates: DataFrame, sources: Sources) -> DataFrame:
    policies = prefilter_by_keys(
        sources.policies.selectExpr("policy_id", "true AS has_policy"),
        updates,
        "policy_id",
    )
    joined = lookup(
        updates,
        policies,
        "policy_id",
        hot=find_skewed_keys(updates, policies, "policy_id"),
    )
    reasons_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in UPDATE_FAULTS.items()
    )
    invalid_updates = joined.filter(" OR ".join(UPDATE_FAULTS.values()))
    return invalid_updates.selectExpr(
        *updates.columns, f"array_compact(array({reasons_sql})) AS reasons"
    )


def _merge_counts(table: Table, counts: DataFrame, *keys: str) -> DataFrame:
    """Sum `counts` by `keys`, including any existing totals in `table`."""
    if table.exists():
        counts = counts.union(table.read().select(counts.columns))
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts.columns if name not in keys]
    )
