"""DuckDB reference queries for the frequency and severity design matrices and evaluation metrics."""

from ratewright.plans import shared_sql as sql

FREQUENCY_DESIGN = f"""
WITH {sql.POLICY_MASTER},
usable AS (
    SELECT * FROM policy_master
    WHERE policy_duration_months > 0 AND vehicle_power + age + vehicle_age + bonus_malus + economic_index IS NOT NULL
)
SELECT policy_id, total_claims_per_policy AS claim_count, ln(exposure_years) AS log_exposure,
       age, vehicle_age, vehicle_power, bonus_malus, economic_index,
       age * bonus_malus AS age_bonus_malus_interaction,
       vehicle_power * vehicle_age AS power_vehicle_age_interaction,
       bonus_malus * economic_index AS bonus_malus_econ_interaction,
       {sql.indicators("usable", "region", "vehicle_type")} AS indicators
FROM usable"""

SEVERITY_DESIGN = f"""
WITH {sql.claim_master(sql.DISTINCT_CLAIMS)},
usable AS (
    SELECT * FROM claim_master
    WHERE claim_amount > 0 AND annual_premium != 0 AND region IS NOT NULL AND vehicle_type IS NOT NULL
      AND vehicle_power + age + vehicle_age + bonus_malus + claim_report_delay_days + inflation_index
          + reported_claim_amount IS NOT NULL
)
SELECT claim_id, claim_amount, age, vehicle_age, vehicle_power, bonus_malus, claim_report_delay_days, inflation_index,
       reported_claim_amount / annual_premium AS claim_to_premium_ratio, delay_flag AS suspicious_delay_flag,
       (reported_claim_amount > 4000 AND claim_report_delay_days <= 3)::INT AS large_and_fast_flag,
       {sql.indicators("usable", "region", "vehicle_type")} AS indicators
FROM usable"""

FREQUENCY_SCORE_METRICS = """
SELECT count(*) AS policy_count, avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse,
       avg(2 * (y * ln(IF(y > 0, y / p, 1)) - y + p)) AS poisson_deviance,
       IF(avg(y) > 0, var_samp(y) / avg(y), NULL) AS dispersion, coalesce(dispersion > 1.5, false) AS overdispersed
FROM (
    SELECT number_of_claims AS y, greatest(expected_claim_frequency, 1e-9) AS p
    FROM scored_portfolio WHERE number_of_claims IS NOT NULL AND expected_claim_frequency IS NOT NULL
)"""

SEVERITY_SCORE_METRICS = """
SELECT count(*) AS policy_count, avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse,
       100 * avg(abs(y - p) / greatest(y, 1e-6)) AS mape, avg(p) AS predicted_mean, avg(y) AS actual_mean
FROM (
    SELECT total_claim_amount / number_of_claims AS y, expected_claim_severity AS p
    FROM scored_portfolio WHERE number_of_claims > 0 AND total_claim_amount > 0 AND p IS NOT NULL
)"""
