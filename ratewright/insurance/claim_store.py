"""Current claim state and derived per-policy totals, maintained incrementally with upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from ratewright.insurance.masters import (
    CLAIM_TOTALS,
    aggregate_claim_totals,
    deduplicate_claims,
    with_precomputed_totals,
)
from ratewright.operators.joins import prefilter_by_keys
from ratewright.sources.outputs import Outputs

# Audit columns that track a claim's last change, with defaults for claims that have never changed.
AUDIT_COLUMN_DEFAULTS = {
    "changed_at": "CAST(NULL AS TIMESTAMP)",
    "action": "'kept'",
    "update_id": "CAST(NULL AS BIGINT)",
    "previous_policy_id": "policy_id",
}


class ClaimStore:
    """Maintains two output tables: `current_claims`, keyed by claim, and `policy_totals`, keyed by policy.

    The totals record the claims version they were computed from. A refresh applies all changes since
    that version, so a failure between the two writes loses no data. The totals contain no policy
    attributes, so policy changes cannot make them stale.
    """

    def __init__(self, outputs: Outputs):
        self.claims = outputs.table("current_claims", key="claim_id")
        self.totals = outputs.table("policy_totals", key="policy_id")

    def load_if_empty(self, claims_df: DataFrame) -> None:
        """Run the initial load of deduplicated claims if the claims table does not exist yet."""
        if not self.claims.exists():
            audit_defaults = {
                name: expr(sql) for name, sql in AUDIT_COLUMN_DEFAULTS.items()
            }
            self.claims.replace(
                deduplicate_claims(claims_df).withColumns(audit_defaults)
            )

    def current_claims(self) -> DataFrame:
        """Return each claim with `changed_at` and its `action` since the initial load: 'kept', 'updated' or 'inserted'."""
        return self.claims.read().drop("update_id", "previous_policy_id")

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the latest update for each claim, skipping updates that are stale or already applied."""
        target_df = self.claims.read()
        state_columns = [
            name
            for name in target_df.columns
            if name not in ("claim_id", "action", "previous_policy_id")
        ]
        null_columns = {
            name: lit(None).cast(target_df.schema[name].dataType)
            for name in state_columns
            if name not in updates_df.columns
        }
        latest_state = max_by(
            struct(*state_columns), struct("changed_at", "update_id")
        ).alias("state")
        latest_df = (
            updates_df.withColumns(null_columns)
            .groupBy("claim_id")
            .agg(latest_state)
            .select("claim_id", "state.*")
        )
        existing_df = target_df.selectExpr(
            "claim_id", "struct(changed_at, update_id, action, policy_id) AS old"
        )
        upserts_df = latest_df.join(
            prefilter_by_keys(existing_df, updates_df, "claim_id"), "claim_id", "left"
        ).filter(
            "old.changed_at IS NULL OR (changed_at, update_id) > (old.changed_at, old.update_id)"
        )
        audit_columns = {
            "action": expr(
                "IF(old.action IN ('kept', 'updated'), 'updated', 'inserted')"
            ),
            "previous_policy_id": col("old.policy_id"),
        }
        self.claims.add(upserts_df.withColumns(audit_columns).select(target_df.columns))

    def refresh_totals(self) -> None:
        """Refresh the totals to the current claims version, recomputing only affected policies where possible."""
        claims_version = self.claims.version()
        totals_version = self.totals.version()
        if totals_version == claims_version:
            return
        claims_df = (
            self.claims.read()
            .select("policy_id", "claim_amount", "fraud_label")
            .filter("policy_id IS NOT NULL")
        )
        changes_df = (
            None
            if totals_version is None
            else self.claims.changes_after(totals_version)
        )
        if changes_df is None:
            self.totals.replace(
                aggregate_claim_totals(claims_df).fillna(0), claims_version
            )
            return
        affected_keys_df = changes_df.selectExpr(
            "explode(array(policy_id, previous_policy_id)) AS policy_id"
        ).dropna()
        totals_df = aggregate_claim_totals(
            prefilter_by_keys(claims_df, affected_keys_df, "policy_id")
        )
        self.totals.add(
            affected_keys_df.distinct().join(totals_df, "policy_id", "left").fillna(0),
            claims_version,
        )

    def totals_of(self, policies_df: DataFrame) -> DataFrame:
        """Return the stored totals for each policy in `policies_df`, with the loss ratio at its current premium."""
        return with_precomputed_totals(policies_df, self.totals.read()).select(
            "policy_id", *CLAIM_TOTALS, "loss_ratio"
        )
