"""DuckDB SQL reference queries for the claim upsert jobs, expressed as a full rebuild."""

CLAIM_UPDATES_UPSERT = """
SELECT DISTINCT *, NULL::TIMESTAMPTZ AS changed_at, 'kept' AS action
FROM claims ANTI JOIN claim_updates USING (claim_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id), IF(claim_id IN (SELECT claim_id FROM claims), 'updated', 'inserted') AS action
FROM claim_updates
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, update_id DESC) = 1"""

POLICY_MASTER_REFRESH = f"""
SELECT policy_id, count(claim_id) AS total_claims_per_policy,
       coalesce(sum(claim_amount), 0) AS total_claim_amount_per_policy,
       coalesce(avg(claim_amount), 0) AS average_claim_amount_per_policy,
       coalesce(sum(fraud_label), 0)::BIGINT AS fraud_count_per_policy,
       total_claim_amount_per_policy / nullif(annual_premium, 0) AS loss_ratio
FROM policies LEFT JOIN ({CLAIM_UPDATES_UPSERT}) USING (policy_id)
GROUP BY policy_id, annual_premium"""
