"""DuckDB SQL reference queries for the preparation jobs that do not use random sampling."""

from ratewright.plans import shared_sql as sql


def _impute_median(*columns: str) -> str:
    return ", ".join(
        f"coalesce({name}, (SELECT median(r.{name}::DOUBLE) FROM raw r)) AS {name}"
        for name in columns
    )


def _impute_mode(*columns: str, default: str = "'Unknown'") -> str:
    return ", ".join(f"""coalesce({name},
            (SELECT r.{name} FROM raw r WHERE r.{name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
            {default}) AS {name}""" for name in columns)


def _feature_columns(days_to_report: str) -> str:
    return f"""
    coalesce(claim_amount / nullif(yearly_premium, 0), 0) AS claim_to_premium_ratio,
    ln(1 + greatest(claim_amount, 0)) AS log_claim_amount,
    coalesce({days_to_report}, 0)::INT AS days_to_report,
    (days_to_report > 30)::INT AS suspicious_delay_flag,
    (days_to_report <= 7 AND claim_amount > large_amount)::INT AS large_and_fast_flag"""


def _parse_date(column: str) -> str:
    is_iso_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"IF({is_iso_format}, try_cast({column} AS DATE), NULL)"


_LARGE_CLAIM_THRESHOLD = (
    "(SELECT quantile_cont(r.claim_amount, 0.9) FROM raw r) AS large_amount"
)

MODELING_DATASET = f"""
WITH raw AS (
    SELECT p.*, count(k.claim_id) AS number_of_claims, coalesce(sum(k.claim_amount), 0) AS total_claim_amount,
           coalesce(avg(k.claim_amount), 0) AS claim_amount, max(k.fraud_label) AS fraud_label,
           max(k.claim_date) AS claim_date
    FROM policies p LEFT JOIN claims k ON k.policy_id = p.policy_id GROUP BY ALL
),
filled AS (
    SELECT policy_id, {_impute_median("policy_duration_months")}, {_impute_mode("vehicle_type")},
           {_impute_median("vehicle_power", "vehicle_age", "annual_mileage")}, {_impute_mode("coverage_type")},
           {_impute_median("deductible_amount", "annual_premium", "inflation_index", "economic_index")},
           number_of_claims, total_claim_amount, claim_amount, {_impute_median("fraud_label")},
           {_impute_mode("claim_date", "policy_start_date", default="NULL")}, {_LARGE_CLAIM_THRESHOLD}
    FROM raw
)
SELECT * EXCLUDE (claim_date, policy_start_date, large_amount, yearly_premium),
       {_feature_columns("claim_date - policy_start_date")}
FROM (SELECT *, annual_premium AS yearly_premium FROM filled)"""

BROKER_MODELING_DATASET = f"""
WITH raw AS (
    SELECT p.*, count(k.claim_id) AS number_of_claims, coalesce(sum(k.claim_amount), 0) AS total_claim_amount,
           coalesce(avg(k.claim_amount), 0) AS claim_amount, max(k.incident_date) AS incident_date,
           max(k.claim_report_date) AS claim_report_date
    FROM (SELECT DISTINCT * FROM broker_policies) p LEFT JOIN broker_claims k ON k.policy_no = p.policy_number
    GROUP BY ALL
),
filled AS (
    SELECT policy_number, number_of_claims, total_claim_amount, claim_amount, {_impute_median("premium")},
           {_impute_mode("vehicle_year", "incident_date", "claim_report_date")}, {_LARGE_CLAIM_THRESHOLD}
    FROM raw
),
aged AS (
    SELECT *, premium AS yearly_premium,
           IF(regexp_full_match(vehicle_year, '[0-9]+'), greatest(0, 2026 - try_cast(vehicle_year AS DOUBLE)), NULL)
               AS known_age
    FROM filled
)
SELECT policy_number, premium, coalesce(known_age, median(known_age) OVER ()) AS vehicle_age,
       number_of_claims, total_claim_amount, claim_amount,
       {_feature_columns(_parse_date("claim_report_date") + " - " + _parse_date("incident_date"))},
       (large_and_fast_flag = 1 OR claim_to_premium_ratio > 3)::INT AS fraud_label
FROM aged"""

BROKER_POLICY_CLEANING = f"""
WITH raw AS (SELECT DISTINCT * FROM broker_policies)
SELECT policy_number, {_impute_mode("region")}, {_impute_median("age")},
       {_impute_mode("vehicle_type", "vehicle_year", "coverage_type")}, {_impute_median("annual_mileage", "premium")}
FROM raw"""

BROKER_ONE_HOT = f"""
SELECT policy_number, age, annual_mileage, premium,
       {sql.indicators("broker_policies", "region", "vehicle_type", "coverage_type")} AS indicators
FROM broker_policies"""

SCORING_ALIGNMENT = f"""
WITH own_book AS (SELECT * FROM policies JOIN customers USING (customer_id))
SELECT policy_number,
       ([coalesce(age, 0), coalesce(annual_mileage, 0), 0]
           || {sql.indicators("own_book", "region", "vehicle_type")})::DOUBLE[] AS features
FROM broker_policies"""
