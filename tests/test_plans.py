"""Test the physical plan properties that the jobs rely on at scale."""

import re
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from ratewright.functions.distributions import normal_quantile
from ratewright.insurance import designs, masters
from ratewright.operators import joins
from ratewright.plans import (
    dashboards,
    exploration,
    fraud,
    fraud_sql,
    ingest,
    ingest_sql,
    preparation,
    pricing,
    rating,
    warehouse,
    warehouse_sql,
)
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources
from ratewright.streaming import claims as streams
from ratewright.streaming import claims_sql
from tests.compare import assert_same_rows, to_sorted_pandas, run_sql

# Disable auto-broadcast and partition coalescing so Spark plans the small test tables like large ones.
LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_master_joins_spread_hot_and_null_keys_across_partitions(spark, spark_settings):
    spark_settings(LARGE_DATA_SPARK_CONF)
    skewed_key_expr = "CASE id % 4 WHEN 0 THEN 3 WHEN 1 THEN NULL ELSE id END"
    customers = spark.range(40_000).selectExpr("id AS customer_id", "-id AS age")
    policies = spark.range(40_000).selectExpr(
        "id AS policy_id",
        f"1 + {skewed_key_expr} AS customer_id",
        "1 AS annual_premium",
    )
    claims = spark.range(1, 40_001).selectExpr(
        "id AS claim_id",
        f"3 + {skewed_key_expr} AS policy_id",
        "1 AS claim_amount",
        "1 AS claim_report_delay_days",
    )
    for master_df in (
        masters.build_policy_master(policies, claims, customers),
        masters.build_claim_master(claims, policies, customers),
    ):
        pdf = to_sorted_pandas(master_df.withColumn("task", spark_partition_id()))
        assert len(pdf) == 40_000 and pdf["age"].equals(
            -pdf["customer_id"].where(pdf["customer_id"] < 40_000)
        )
        assert pdf["task"].value_counts().max() < 1.6 * 40_000 / 16


def test_hot_key_threshold_decreases_with_more_partitions(spark, spark_settings):
    def find_hot_keys(num_partitions: int) -> set:
        spark_settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        return set(
            joins.frequent_keys(
                spark.range(1_000_000).selectExpr("if(id % 250 = 0, -1, id) AS id"),
                "id",
            )
        )

    assert find_hot_keys(8) == set() and find_hot_keys(150) == {-1}


def test_join_spreads_duplicate_rows_across_partitions(spark, spark_settings):
    spark_settings(LARGE_DATA_SPARK_CONF)
    duplicates_df = spark.range(20_000, numPartitions=40).selectExpr("7L AS id")
    partition_ids = to_sorted_pandas(
        joins.join_parents(duplicates_df, spark.range(10), "id").select(
            spark_partition_id().alias("task")
        )
    )
    assert (
        len(partition_ids) == 20_000
        and partition_ids["task"].value_counts().max() <= 4000
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (warehouse.policy_master, warehouse_sql.POLICY_MASTER),
        (warehouse.claim_master, warehouse_sql.CLAIM_MASTER),
        (fraud.fraud_design, fraud_sql.FRAUD_DESIGN),
        (ingest.policy_master_refresh, ingest_sql.POLICY_MASTER_REFRESH),
        (streams.stream_claim_enrichment, claims_sql.STREAM_CLAIM_ENRICHMENT),
        (streams.stream_claim_checks, claims_sql.STREAM_CLAIM_CHECKS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_large_table_plans_match_sql_results(
    spark, spark_settings, odd_book, job, statement
):
    spark_settings(LARGE_DATA_SPARK_CONF)
    assert_same_rows(job(spark, odd_book), run_sql(odd_book, statement))


@pytest.mark.parametrize(
    "job",
    [
        dashboards.dashboard_table,
        pricing.policy_risk_segments,
        preparation.policy_holdout_split,
    ],
    ids=lambda job: job.__name__,
)
def test_splitting_by_rank_avoids_shuffle(spark, odd_book, job):
    assert "Exchange" not in get_final_plan(job(spark, odd_book))


@pytest.mark.parametrize(
    "job",
    [
        fraud.fraud_roc_curve,
        preparation.surrogate_policy_keys,
        rating.previous_claim_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_ranking_avoids_single_partition_and_cross_joins(spark, odd_book, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", get_final_plan(job(spark, odd_book))
    )


def test_scans_prune_unused_columns(spark, odd_book):
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        get_final_plan(exploration.fraud_rate_by_group(spark, odd_book)),
    )
    assert sorted(read_schemas) == [
        "struct<customer_id:bigint,region:string>",
        "struct<policy_id:bigint,customer_id:bigint,vehicle_type:string>",
        "struct<policy_id:bigint,fraud_label:int>",
    ]


def test_null_filters_are_pushed_down_through_salted_joins(
    spark, spark_settings, odd_book
):
    spark_settings(LARGE_DATA_SPARK_CONF)
    sources = Sources(spark, odd_book)
    master_df = masters.build_claim_master(
        sources.claims, sources.policies, sources.customers, each_once=True
    )
    plan = get_final_plan(designs.build_fraud_features(master_df, "claim_id"))
    assert "IsNotNull(bonus_malus)" in plan and "LeftOuter" not in plan


def test_regions_are_broadcast_only_within_size_limit(
    spark, spark_settings, odd_book, monkeypatch
):
    spark_settings(LARGE_DATA_SPARK_CONF)
    assert (
        get_final_plan(rating.policy_tariff(spark, odd_book)).count("BroadcastHashJoin")
        == 1
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_final_plan(rating.policy_tariff(spark, odd_book))


def test_count_orphans_does_not_broadcast_parent_keys(spark):
    child_df = spark.range(30).selectExpr("nullif(id % 15, 0) AS id")
    orphan_count_df = joins.count_orphans(
        child_df, spark.range(20).selectExpr("id % 10 AS id"), "id"
    )
    assert (
        "Broadcast" not in get_final_plan(orphan_count_df)
        and orphan_count_df.first().violations == 12
    )


def test_warehouse_build_does_not_broadcast_small_files_with_many_rows(
    spark, odd_book, monkeypatch
):
    original_write, plans = Outputs.write, []

    def capture_plan_and_write(outputs, name, df):
        plans.append(get_final_plan(df))
        return original_write(outputs, name, df)

    monkeypatch.setattr(Outputs, "write", capture_plan_and_write)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 20)
    assert_same_rows(
        warehouse.warehouse_build(spark, odd_book),
        run_sql(odd_book, warehouse_sql.WAREHOUSE_BUILD),
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {"region"}


def test_prefilter_applies_only_within_broadcast_key_limit(
    spark, spark_settings, monkeypatch
):
    spark_settings(LARGE_DATA_SPARK_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    large_df = spark.range(100)
    assert joins.prefilter_by_keys(large_df, spark.range(3), "id").count() == 3
    assert joins.prefilter_by_keys(large_df, spark.range(4), "id") is large_df


def test_normal_quantile_matches_inverse_cdf_without_python_udf(spark):
    tail_probs = [0.5, 0.3, 0.075, 0.07, 1e-5, 1e-11, 1e-12, 1e-200]
    quantiles_df = (
        spark.range(1)
        .select(explode(lit(tail_probs)))
        .select(normal_quantile(col("col"), lit(False)))
    )
    assert [row[0] for row in quantiles_df.collect()] == pytest.approx(
        list(map(NormalDist().inv_cdf, tail_probs)), rel=1e-14
    )
    assert "Python" not in get_final_plan(quantiles_df)
