"""The declared columns and types of every source."""

from collections.abc import Mapping

CUSTOMERS = {
    "customer_id": "bigint",
    "age": "int",
    "gender": "string",
    "region": "string",
    "city_density": "string",
    "income_level": "string",
    "driving_experience_years": "int",
    "bonus_malus": "double",
    "marital_status": "string",
    "number_of_children": "int",
}

POLICIES = {
    "policy_id": "bigint",
    "customer_id": "bigint",
    "policy_start_date": "date",
    "policy_duration_months": "int",
    "vehicle_type": "string",
    "vehicle_power": "double",
    "vehicle_age": "int",
    "annual_mileage": "int",
    "coverage_type": "string",
    "deductible_amount": "double",
    "annual_premium": "double",
    "inflation_index": "double",
    "economic_index": "double",
}

CLAIMS = {
    "claim_id": "bigint",
    "policy_id": "bigint",
    "claim_date": "date",
    "accident_type": "string",
    "weather_condition": "string",
    "injury_involved": "boolean",
    "claim_amount": "double",
    "claim_report_delay_days": "int",
    "police_report_filed": "boolean",
    "fraud_label": "int",
    "reported_claim_amount": "double",
}

EXTERNAL_RISK_FACTORS = {
    "region": "string",
    "accident_rate_region": "double",
    "fraud_rate_region": "double",
    "average_repair_cost_region": "double",
    "weather_risk_index": "double",
    "region_risk_index": "double",
}

CLAIM_UPDATES = {"update_id": "bigint", "changed_at": "timestamp", **CLAIMS}

CSV_FILES = {"file_name": "string", "file_kind": "string", "file_text": "string"}

BROKER_POLICIES = {
    "policy_number": "string",
    "region": "string",
    "age": "int",
    "vehicle_type": "string",
    "vehicle_year": "string",
    "coverage_type": "string",
    "annual_mileage": "int",
    "premium": "double",
}

BROKER_CLAIMS = {
    "claim_id": "bigint",
    "policy_no": "string",
    "incident_date": "string",
    "claim_report_date": "string",
    "claim_amount": "double",
}

SCORED_PORTFOLIO = {
    "book_policy_id": "bigint",
    "region": "string",
    "age": "int",
    "vehicle_type_city_car": "boolean",
    "vehicle_type_electric": "boolean",
    "vehicle_type_sedan": "boolean",
    "vehicle_type_sports_car": "boolean",
    "premium": "double",
    "number_of_claims": "int",
    "total_claim_amount": "double",
    "fraud_label": "int",
    "expected_claim_frequency": "double",
    "expected_claim_severity": "double",
    "fraud_probability": "double",
}

FRAUD_TREES = {
    "tree_id": "bigint",
    "feature": "array<string>",
    "threshold": "array<double>",
    "left_child": "array<int>",
    "right_child": "array<int>",
    "cover": "array<double>",
    "fraud_share": "array<double>",
}

DECLARED_SCHEMAS = {
    "customers": CUSTOMERS,
    "policies": POLICIES,
    "claims": CLAIMS,
    "external_risk_factors": EXTERNAL_RISK_FACTORS,
    "claim_updates": CLAIM_UPDATES,
    "csv_files": CSV_FILES,
    "broker_policies": BROKER_POLICIES,
    "broker_claims": BROKER_CLAIMS,
    "scored_portfolio": SCORED_PORTFOLIO,
    "fraud_trees": FRAUD_TREES,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
