"""Incremental ingestion of branch office files and claim updates between full loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewright.insurance import branch_loads
from ratewright.insurance.claim_store import ClaimStore
from ratewright.sources.branch_files import Delivery
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources
from ratewright.sources.scratch import materialize

log = logging.getLogger(__name__)


def claim_files_ingest(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    loose_files: bool = False
) -> DataFrame:
    """Load claim files into a typed table, quarantine malformed lines, and return each line's parse result.

    Files are read from the `csv_files` table, or recursively from `source_dir` if `loose_files` is set.
    """
    delivery = _read_delivery(spark, source_dir, "claims", loose_files)
    parsed_df = materialize(branch_loads.parse_claims(delivery))
    Outputs(spark, output_dir).write_all(
        {
            "branch_claims": lambda: branch_loads.get_valid_rows(parsed_df),
            "skipped_claim_files": lambda: branch_loads.list_skipped_files(delivery),
            "quarantined_claim_lines": lambda: branch_loads.get_rejected_lines(
                parsed_df
            ),
        }
    )
    return parsed_df.drop("raw_line")


def policy_files_ingest(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    loose_files: bool = False
) -> DataFrame:
    """Load policy files with differing headers into a standard schema, and report rejected lines and files.

    Files are read from the `csv_files` table, or recursively from `source_dir` if `loose_files` is set.
    """
    delivery = _read_delivery(spark, source_dir, "policies", loose_files)
    parsed_df = materialize(branch_loads.parse_policies(delivery))
    tables = Outputs(spark, output_dir).write_all(
        {
            "branch_policies": lambda: branch_loads.get_valid_rows(parsed_df),
            "quarantined_policy_lines": lambda: branch_loads.get_rejected_lines(
                parsed_df
            ),
            "skipped_policy_files": lambda: branch_loads.list_skipped_files(delivery),
            "refused_policy_files": lambda: branch_loads.refused_policy_files(delivery),
        }
    )
    if not tables["refused_policy_files"].isEmpty():
        log.warning(
            "Some policy files lack a required column; the table refused_policy_files lists them."
        )
    return tables["branch_policies"]


def claim_updates_upsert(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected claims into the claim store, and return the latest record for each claim."""
    sources = Sources(spark, source_dir)
    store = ClaimStore(Outputs(spark, output_dir))
    store.load_if_empty(sources.claims)
    store.merge(sources.read("claim_updates"))
    return store.current_claims()


def policy_master_refresh(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert claim updates, and recompute the stored totals of each updated claim's current and previous policy."""
    sources = Sources(spark, source_dir)
    store = ClaimStore(Outputs(spark, output_dir))
    store.load_if_empty(sources.claims)
    store.refresh_totals()
    store.merge(sources.read("claim_updates"))
    store.refresh_totals()
    return store.totals_of(sources.policies)


def _read_delivery(
    spark: SparkSession, source_dir: str, kind: str, loose_files: bool
) -> Delivery:
    if loose_files:
        delivery = Delivery.from_folder(spark, source_dir)
        if delivery.hidden:
            log.warning(
                "%d hidden files were skipped, such as %s.",
                len(delivery.hidden),
                delivery.hidden[0],
            )
        return delivery
    return Delivery.from_texts(
        Sources(spark, source_dir).read("csv_files").filter(col("file_kind") == kind)
    )
