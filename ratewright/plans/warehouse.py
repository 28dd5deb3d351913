"""Warehouse load jobs that validate the four source tables and build the policy and claim masters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewright.insurance import masters, quality
from ratewright.operators import profiling
from ratewright.operators.joins import require_parents, require_unique, union_all
from ratewright.session import run_concurrently
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources


def warehouse_build(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the sources, write both master tables and return a one-row load summary.

    A duplicate key in a lookup table fails the load. Other integrity violations and cast failures
    are reported and logged.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    tables = sources.warehouse()
    require_unique({"policy_id": sources.policies, **_customer_lookups(sources)})
    output_tables = outputs.write_all(
        {
            "policy_master": lambda: build_full_policy_master(sources),
            "claim_master": lambda: build_full_claim_master(sources),
            "source_profile": lambda: _null_profiles(tables),
            "unreadable_values": sources.unreadable_values,
            "integrity_report": lambda: quality.check_integrity(*tables.values()),
        }
    )
    quality.log_integrity_violations(output_tables["integrity_report"])
    quality.log_cast_failures(output_tables["unreadable_values"])
    return outputs.write(
        "load_summary",
        masters.summarize(
            output_tables["policy_master"], output_tables["claim_master"]
        ),
    )


def policy_master(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write policies enriched with customer data, regional risk, claim totals, loss ratio and exposure."""
    sources = Sources(spark, source_dir)
    require_unique(_customer_lookups(sources))
    return Outputs(spark, output_dir).write(
        "policy_master", build_full_policy_master(sources)
    )


def claim_master(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write claim rows enriched with policy, customer, regional risk, claim-to-premium ratio and late-report flag."""
    sources = Sources(spark, source_dir)
    require_unique({"policy_id": sources.policies, **_customer_lookups(sources)})
    return Outputs(spark, output_dir).write(
        "claim_master", build_full_claim_master(sources)
    )


def regional_loss_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize policies, claims, fraud and loss ratio by region."""
    sources = Sources(spark, source_dir)
    return masters.aggregate_regional_losses(
        masters.build_policy_master(sources.policies, sources.claims, sources.customers)
    )


def source_profile(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each source table's shape and per-column null counts, and write a five-row preview of it."""
    tables = Sources(spark, source_dir).warehouse()
    previews = {
        f"{name}_preview": partial(profiling.preview, df) for name, df in tables.items()
    }
    Outputs(spark, output_dir).write_all(previews)
    return _null_profiles(tables)


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counts to find constant columns and categoricals whose cardinality is too high to encode."""
    sources = Sources(spark, source_dir)

    def profile(name: str) -> DataFrame:
        return _with_table_name(name, profiling.distinct_profile(sources.read(name)))

    profiles = run_concurrently(
        spark,
        {name: partial(profile, name) for name in ("customers", "policies", "claims")},
    )
    return union_all(*profiles.values())


def integrity_report(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count foreign key, primary key and range violations. They are logged as warnings and never fail the job."""
    checks_df = quality.check_integrity(
        *Sources(spark, source_dir).warehouse().values()
    )
    report_df = Outputs(spark, output_dir).write("integrity_report", checks_df)
    quality.log_integrity_violations(report_df)
    return report_df


def source_sanity_report(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run sanity checks on the sources. With `strict`, a reference to an unknown customer or policy fails the job."""
    sources = Sources(spark, source_dir)
    if strict:
        require_parents(sources.policies, sources.customers, "customer_id")
        require_parents(sources.claims, sources.policies, "policy_id")
    return quality.check_plausibility(
        sources.customers, sources.policies, sources.claims
    )


def build_full_policy_master(sources: Sources) -> DataFrame:
    return masters.build_policy_master(
        sources.policies, sources.claims, sources.customers, sources.regions
    )


def build_full_claim_master(sources: Sources) -> DataFrame:
    return masters.build_claim_master(
        sources.claims, sources.policies, sources.customers, sources.regions
    )


def _customer_lookups(sources: Sources) -> dict[str, DataFrame]:
    return {"customer_id": sources.customers, "region": sources.regions}


def _null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        *[
            _with_table_name(name, profiling.null_profile(df))
            for name, df in tables.items()
        ]
    )


def _with_table_name(name: str, profile_df: DataFrame) -> DataFrame:
    return profile_df.select(lit(name).alias("table_name"), "*")
