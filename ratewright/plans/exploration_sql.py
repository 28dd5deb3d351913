"""DuckDB SQL reference queries for the exact results of the exploratory analysis."""

from ratewright.plans import shared_sql as sql

PORTFOLIO_OVERVIEW = f"""
WITH {sql.POLICY_MASTER}
SELECT count(*) AS policy_count, avg(exposure_years) AS avg_exposure, avg(claim_frequency) AS avg_claim_frequency,
       avg(annual_premium) AS avg_premium, avg(loss_ratio) AS avg_loss_ratio,
       avg((fraud_count_per_policy > 0)::INT) AS fraud_rate,
       coalesce(avg_loss_ratio > 0.8 OR avg_claim_frequency > 0.15, false) AS risky
FROM policy_master"""

PORTFOLIO_HISTOGRAMS = f"""
WITH {sql.POLICY_MASTER}
{sql.histograms("policy_master", {"claim_frequency": 30, "loss_ratio": 30, "exposure_years": 20}, "policy_count")}"""

_FACTOR_CTES = f"""
{sql.POLICY_MASTER},
bands(age_band, youngest, oldest) AS (
    VALUES ('18-24', 17, 25), ('25-34', 26, 35), ('35-44', 36, 45), ('45-54', 46, 55), ('55-64', 56, 65),
           ('65-74', 66, 75), ('75+', 76, 90)
),
factors AS (
    SELECT age_band, vehicle_type, region, printf('%.2f', bonus_malus) AS bonus_malus, claim_frequency AS x
    FROM policy_master FULL JOIN bands ON age BETWEEN youngest AND oldest
)"""

FREQUENCY_BY_FACTOR = f"""
WITH {_FACTOR_CTES}
SELECT factor, level, count(x) AS policy_count, avg(x) AS avg_claim_frequency, {sql.position("factor", "avg(x)")}
FROM {sql.levels("factors", "factor", "age_band", "vehicle_type", "region", "bonus_malus")}
GROUP BY factor, level"""

FREQUENCY_BOX_STATS = f"""
WITH {_FACTOR_CTES}
{sql.box_plots(sql.levels("factors", "factor", "age_band", "vehicle_type", "region"), "factor, level", "policy_count")}
"""

POLICY_CORRELATION_MATRIX = f"""
WITH {sql.POLICY_MASTER},
numbers AS (
    SELECT policy_id, COLUMNS(* EXCLUDE (
        policy_id, customer_id, policy_start_date, vehicle_type, coverage_type, gender, region, city_density,
        income_level, marital_status))::DOUBLE
    FROM policy_master
),
cells AS (SELECT * FROM numbers UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (policy_id)))))
SELECT a.name AS variable_a, b.name AS variable_b, count(a.x + b.x) AS pair_count,
       {sql.pearson("a.x", "b.x")} AS correlation
FROM cells a JOIN cells b USING (policy_id)
GROUP BY a.name, b.name HAVING count(a.x) > 0 AND count(b.x) > 0"""

ECONOMIC_SENSITIVITY = f"""
WITH {sql.POLICY_MASTER}
""" + " UNION ALL ".join(
    f"""SELECT '{x}' AS driver, count({x} + {y}) AS policy_count,
               nullif(regr_slope({y}, {x}), 'NaN'::DOUBLE) AS slope,
               nullif(regr_intercept({y}, {x}), 'NaN'::DOUBLE) AS intercept,
               {sql.pearson(x, y)} AS correlation, coalesce(correlation > 0.2, false) AS sensitive
        FROM policy_master"""
    for x, y in (
        ("inflation_index", "loss_ratio"),
        ("region_risk_index", "claim_frequency"),
    )
)

SEVERITY_MOMENTS = """
SELECT count(claim_amount) AS claim_count, avg(claim_amount) AS mean, median(claim_amount) AS median,
       stddev_samp(claim_amount) AS std,
       avg(deviation ^ 3) / nullif(avg(deviation ^ 2), 0) ^ 1.5 AS skewness,
       avg(deviation ^ 4) / nullif(avg(deviation ^ 2), 0) ^ 2 AS kurtosis,
       coalesce(skewness > 1 OR kurtosis > 5, false) AS heavy_tailed
FROM (
    SELECT claim_amount,
           IF(min(claim_amount) OVER () < max(claim_amount) OVER (), claim_amount - avg(claim_amount) OVER (), 0)
               AS deviation
    FROM claims
)"""

SEVERITY_HISTOGRAMS = f"""
WITH scales AS (SELECT claim_amount AS raw, ln(IF(claim_amount > -1, 1 + claim_amount, NULL)) AS log FROM claims)
{sql.histograms("scales", {"raw": 35, "log": 35}, "claim_count")}"""

FRAUD_RATE_BY_GROUP = f"""
WITH {sql.claim_master()}
SELECT dimension, level, count(*) AS claim_count, count(fraud_label) AS labelled_count,
       avg(fraud_label) AS fraud_rate, {sql.position("dimension", "avg(fraud_label)")}
FROM {sql.levels("claim_master", "dimension", "region", "vehicle_type")}
GROUP BY dimension, level"""

FRAUD_AMOUNT_BOX_STATS = sql.box_plots(
    "SELECT *, claim_amount AS x FROM claims", "fraud_label", "claim_count"
)

FRAUD_DELAY_DENSITY = sql.histogram(
    "SELECT fraud_label, claim_report_delay_days AS x FROM claims",
    "fraud_label",
    30,
    "claim_count",
    extra=", claim_count / total / ((hi - lo) / 30) AS density",
)

FRAUD_MEDIAN_GAPS = """
SELECT median(amount) FILTER (fraud_label = 1) AS fraud_amount,
       median(amount) FILTER (fraud_label = 0) AS honest_amount, fraud_amount - honest_amount AS fraud_amount_gap,
       median(delay) FILTER (fraud_label = 1) AS fraud_delay,
       median(delay) FILTER (fraud_label = 0) AS honest_delay, fraud_delay - honest_delay AS fraud_delay_gap
FROM (SELECT fraud_label, claim_amount AS amount, claim_report_delay_days::DOUBLE AS delay FROM claims)"""

CLAIM_COUNT_DISPERSION = """
SELECT avg(claims) AS mean, var_samp(claims) AS variance, variance / nullif(mean, 0) AS dispersion,
       coalesce(dispersion > 1.5, false) AS overdispersed
FROM (SELECT count(claim_id) AS claims FROM policies LEFT JOIN claims USING (policy_id) GROUP BY policy_id)"""

EXPLORATORY_REPORT = f"""
WITH overview AS ({PORTFOLIO_OVERVIEW}), economy AS ({ECONOMIC_SENSITIVITY}), moments AS ({SEVERITY_MOMENTS}),
gaps AS ({FRAUD_MEDIAN_GAPS}), counts AS ({CLAIM_COUNT_DISPERSION})
SELECT finding, value, threshold::DOUBLE AS threshold, coalesce(value > threshold, false) AS flagged
FROM (
    SELECT 'mean_loss_ratio', avg_loss_ratio, 0.8 FROM overview
    UNION ALL SELECT 'mean_frequency', avg_claim_frequency, 0.15 FROM overview
    UNION ALL SELECT 'dispersion', dispersion, 1.5 FROM counts
    UNION ALL SELECT 'inflation_corr', correlation, 0.2 FROM economy WHERE driver = 'inflation_index'
    UNION ALL SELECT 'region_risk_corr', correlation, 0.2 FROM economy WHERE driver = 'region_risk_index'
    UNION ALL SELECT 'amount_skewness', skewness, 1 FROM moments
    UNION ALL SELECT 'amount_kurtosis', kurtosis, 5 FROM moments
    UNION ALL SELECT 'fraud_amount_gap', fraud_amount_gap, 0 FROM gaps
    UNION ALL SELECT 'fraud_delay_gap', fraud_delay_gap, 0 FROM gaps
) findings(finding, value, threshold)"""
