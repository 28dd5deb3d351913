"""DuckDB reference queries for each streaming job's output after the entire feed is processed."""

from ratewright.plans import shared_sql as sql
from ratewright.plans.fraud_sql import forest_scores

STREAM_CLAIM_ENRICHMENT = f"""
WITH {sql.claim_master(sql.DISTINCT_CLAIMS)}
SELECT claim_id, policy_id, claim_date, claim_amount, customer_id, vehicle_type, annual_premium, region, bonus_malus,
       fraud_rate_region, claim_to_premium_ratio, delay_flag
FROM claim_master"""

STREAM_POLICY_TOTALS = f"""
SELECT policy_id, count(*) AS total_claims_per_policy, coalesce(sum(claim_amount), 0) AS total_claim_amount_per_policy,
       coalesce(avg(claim_amount), 0) AS average_claim_amount_per_policy,
       coalesce(sum(fraud_label), 0)::BIGINT AS fraud_count_per_policy, max(claim_date) AS last_claim_date
FROM {sql.DISTINCT_CLAIMS} WHERE policy_id IS NOT NULL GROUP BY policy_id"""

STREAM_MONTHLY_FRAUD_RATE = f"""
WITH {sql.claim_master(sql.DISTINCT_CLAIMS)}
SELECT region, date_trunc('month', claim_date)::DATE AS claim_month, count(*) AS claim_count,
       count(*) FILTER (fraud_label = 1) AS fraud_count, avg(fraud_label) AS fraud_rate
FROM claim_master WHERE region IS NOT NULL AND claim_date IS NOT NULL GROUP BY region, claim_month"""

STREAM_CLAIM_CHECKS = """
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day,
       count(DISTINCT update_id) AS update_count, count(*) - update_count AS repeated_rows,
       count(DISTINCT update_id) FILTER (p.policy_id IS NULL) AS unknown_policy,
       count(DISTINCT update_id) FILTER (claim_amount < 0) AS negative_amount
FROM claim_updates u LEFT JOIN policies p ON p.policy_id = u.policy_id GROUP BY change_day"""

STREAM_FRAUD_ALERTS = f"""
SELECT id AS update_id, claim_id, fraud_probability
FROM ({forest_scores("(SELECT DISTINCT * FROM claim_updates)", "update_id")}) WHERE fraud_probability >= 0.5"""
