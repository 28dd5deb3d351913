"""DuckDB reference queries for the warehouse jobs."""

from ratewright.plans import shared_sql as sql
from ratewright.sources.schemas import DECLARED_SCHEMAS

POLICY_MASTER = (
    f"WITH {sql.POLICY_MASTER} SELECT * EXCLUDE (claim_frequency) FROM policy_master"
)

CLAIM_MASTER = f"WITH {sql.claim_master()} SELECT * FROM claim_master"

WAREHOUSE_BUILD = f"""
WITH {sql.POLICY_MASTER}
SELECT count(*) AS policy_rows,
       (SELECT count(*) FROM claims) AS claim_rows,
       coalesce(avg(total_claims_per_policy), 0) AS avg_claims_per_policy,
       (SELECT coalesce(avg(fraud_label), 0) FROM claims) AS fraud_rate,
       {sql.summary_statistics("loss_ratio", "loss_ratio_")}
FROM policy_master"""

REGIONAL_LOSS_SUMMARY = f"""
WITH {sql.POLICY_MASTER}
SELECT region, count(*) AS policy_count, sum(total_claims_per_policy)::BIGINT AS claim_count,
       sum(fraud_count_per_policy)::BIGINT AS fraud_count, coalesce(sum(annual_premium), 0) AS total_premium,
       sum(total_claim_amount_per_policy) AS total_loss, avg(loss_ratio) AS avg_loss_ratio
FROM policy_master WHERE region IS NOT NULL GROUP BY region"""

SOURCE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               {len(DECLARED_SCHEMAS[table])} AS column_count, count(*) FILTER ({column} IS NULL) AS null_count
        FROM {table}"""
    for table in ("customers", "policies", "claims", "external_risk_factors")
    for column in DECLARED_SCHEMAS[table]
)

INTEGRITY_REPORT = """
SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT 'unknown_customer', count(*) FROM policies ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'unknown_policy', count(*) FROM claims ANTI JOIN policies USING (policy_id)
    UNION ALL SELECT 'duplicate_customer_id', count(*) - count(DISTINCT customer_id) FROM customers
    UNION ALL SELECT 'duplicate_policy_id', count(*) - count(DISTINCT policy_id) FROM policies
    UNION ALL SELECT 'duplicate_claim_id', count(*) - count(DISTINCT claim_id) FROM claims
    UNION ALL SELECT 'duplicate_region', count(*) - count(DISTINCT region) FROM external_risk_factors
    UNION ALL SELECT 'invalid_age', count(*) FROM customers WHERE age < 18 OR age > 100
    UNION ALL SELECT 'invalid_bonus_malus', count(*) FROM customers WHERE bonus_malus < 0.5 OR bonus_malus > 1.5
    UNION ALL SELECT 'negative_claim_amount', count(*) FROM claims WHERE claim_amount < 0
) checks(check_name, violations)"""

SOURCE_SANITY_REPORT = f"""
WITH {sql.POLICY_MASTER}, {sql.claim_master()}
SELECT coalesce(avg(fraud_label), 0) AS fraud_rate,
       {sql.summary_statistics("claim_amount", "amount_")},
       {sql.pearson("vehicle_power", "claim_amount")} AS power_amount_corr,
       (SELECT avg(total_claims_per_policy) FROM policy_master) AS avg_claims_per_policy,
       (SELECT {sql.pearson("bonus_malus", "total_claims_per_policy")} FROM policy_master) AS bonus_malus_claims_corr
FROM claim_master"""
