"""DuckDB reference queries for the rule-based jobs."""

from ratewright.plans import shared_sql as sql

# Half-cent ties can round either way, so this query returns the unrounded premium.
POLICY_TARIFF_BEFORE_CENTS = f"""
WITH {sql.POLICY_MASTER}
SELECT policy_id, IF(premium < 300, 300, premium) AS tariff_premium, IF(rate < 0.01, 0.01, rate) AS tariff_frequency
FROM (
    SELECT policy_id,
           400 + 5 * vehicle_power + 300 * bonus_malus + 150 * accident_rate_region
               + CASE coverage_type WHEN 'full' THEN 200 WHEN 'premium' THEN 100 ELSE 0 END AS premium,
           0.05 + 0.002 * vehicle_power + 0.01 * bonus_malus + 0.5 * accident_rate_region
               + 0.00002 * annual_mileage AS rate
    FROM policy_master
)"""

CLAIM_RULE_SCORES = f"""
WITH {sql.claim_master(sql.DISTINCT_CLAIMS)}
SELECT claim_id,
       average_repair_cost_region * CASE vehicle_type WHEN 'SUV' THEN 1.2 WHEN 'sports_car' THEN 1.5 ELSE 1 END
           * IF(injury_involved, 2, 1) AS severity_scale,
       IF(vehicle_power IS NULL, NULL, least(0.3, greatest(0, 0.05 + 0.001 * vehicle_power))) AS injury_probability,
       7e-1 + IF(injury_involved, 0.1, 0) + IF(claim_amount > 4000, 0.1, 0) - 0.15 * delay_flag
           AS police_report_probability,
       0.02 + 0.00001 * claim_amount + fraud_rate_region + 0.02 * delay_flag + IF(NOT police_report_filed, 0.03, 0)
           AS fraud_score
FROM claim_master"""

FRAUD_RATE_CALIBRATION = f"""
WITH RECURSIVE scores AS MATERIALIZED (
    SELECT claim_id, fraud_score FROM ({CLAIM_RULE_SCORES}) WHERE fraud_score IS NOT NULL
),
bisection(step, middle, reach) AS (
    SELECT 0, (-25e-2 + 8e-2) / 2, (8e-2 + 25e-2) / 4
    UNION ALL
    SELECT step + 1,
           IF((SELECT avg(least(0.4, greatest(0, fraud_score + middle))) FROM scores) < 0.05,
              middle + reach, middle - reach),
           reach / 2
    FROM bisection WHERE step < 25
)
SELECT *, least(0.4, greatest(0, fraud_score + shift)) AS calibrated_score
FROM (SELECT *, (SELECT middle FROM bisection WHERE step = 25) AS shift FROM scores)"""

COVERAGE_PERIODS = """
WITH periods AS (
    SELECT policy_id, policy_start_date, policy_start_date + 30 * policy_duration_months AS agreed_end,
           IF(agreed_end > DATE '2026-03-03', DATE '2026-03-03', agreed_end) AS coverage_end,
           IF(coverage_end <= policy_start_date, 1, coverage_end - policy_start_date)::INT AS covered_days
    FROM policies
)
SELECT policy_id, coverage_end, covered_days,
       count(*) FILTER (claim_date >= policy_start_date AND claim_date <= coverage_end) AS claims_inside,
       IF(coverage_end IS NULL, 0, count(claim_date) - claims_inside) AS claims_outside
FROM periods LEFT JOIN claims USING (policy_id)
GROUP BY policy_id, coverage_end, covered_days"""

PREVIOUS_CLAIM_COUNTS = f"""
SELECT claim_id, policy_id, claim_date,
       IF(policy_id IS NULL, NULL,
          row_number() OVER (PARTITION BY policy_id ORDER BY claim_date NULLS LAST, claim_id) - 1
       ) AS number_of_previous_claims
FROM {sql.DISTINCT_CLAIMS}"""

POLICY_CLAIM_EXPANSION = """
SELECT book_policy_id, unnest(generate_series(1, number_of_claims))::INT AS claim_number, region,
       total_claim_amount / number_of_claims AS average_claim_amount
FROM scored_portfolio WHERE number_of_claims > 0"""
