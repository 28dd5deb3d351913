"""Resolve column aliases to standard column names."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ratewright.errors import MissingColumnError

# Accepted source column names for each standard column, in priority order.
COLUMN_ALIASES = {
    "policy_id": ("policy_id", "policy_number", "policy_no"),
    "book_policy_id": ("book_policy_id", "policy_id", "policy_number", "policy_no"),
    "age": ("age", "driver_age", "policyholder_age"),
    "region": ("region", "territory", "geo_region", "policy_region", "claim_region"),
    "bonus_malus": ("bonus_malus", "bonus_malus_factor", "bonus_malus_score"),
    "vehicle_type": ("vehicle_type", "vehicle_class", "vehicle_segment"),
    "vehicle_power": ("vehicle_power", "engine_power", "horsepower"),
    "vehicle_age": ("vehicle_age", "car_age", "vehicle_years"),
    "annual_premium": (
        "annual_premium",
        "earned_premium",
        "premium",
        "written_premium",
        "net_premium",
    ),
    "earned_premium": (
        "earned_premium",
        "annual_premium",
        "premium",
        "written_premium",
        "net_premium",
    ),
    "exposure_years": ("exposure_years", "exposure", "policy_exposure"),
    "inflation_index": ("inflation_index", "inflation", "cpi", "inflation_rate"),
    "inflation": ("inflation", "inflation_rate", "cpi", "inflation_index"),
    "economic_index": (
        "economic_index",
        "inflation",
        "inflation_rate",
        "cpi",
        "region_risk_index",
    ),
    "region_risk_index": (
        "region_risk_index",
        "regional_risk_index",
        "risk_index_region",
    ),
    "claim_date": ("claim_date", "accident_date", "loss_date", "report_date"),
    "claim_amount": (
        "claim_amount",
        "claim_cost",
        "loss_amount",
        "paid_amount",
        "incurred_amount",
    ),
    "reported_claim_amount": (
        "reported_claim_amount",
        "initial_claim_amount",
        "claim_estimate",
        "estimated_claim_amount",
        "reported_amount",
        "initial_reported_amount",
    ),
    "claim_report_delay_days": (
        "delay",
        "report_delay",
        "claim_report_delay_days",
        "days_to_report",
    ),
    "fraud_label": (
        "fraud_flag",
        "fraud_label",
        "is_fraud",
        "fraud_indicator",
        "fraudulent",
    ),
    "total_claims_per_policy": (
        "total_claims_per_policy",
        "claims_count",
        "num_claims",
        "total_claims",
    ),
    "claim_count": (
        "number_of_claims",
        "total_claims_per_policy",
        "claims_count",
        "num_claims",
        "total_claims",
    ),
    "total_claim_amount_per_policy": (
        "total_claim_amount_per_policy",
        "total_claim_amount",
        "total_claims_amount",
        "incurred_loss",
        "loss_amount",
        "total_loss",
        "claim_cost",
    ),
    "fraud_signal": (
        "fraud_pred",
        "fraud_prediction",
        "fraud_flag_pred",
        "fraud_score",
        "fraud_probability",
        "fraud_count_per_policy",
    ),
}


def get_aliases(column: str) -> tuple[str, ...]:
    return COLUMN_ALIASES.get(column, (column,))


def find_column(available_columns: Collection[str], column: str) -> str | None:
    """Return the highest-priority alias of `column` in `available_columns`, or None if there is no match."""
    return next(
        (alias for alias in get_aliases(column) if alias in available_columns), None
    )


def require_column(df: DataFrame, column: str) -> str:
    """Resolve `column` to its name in `df`, raising `MissingColumnError` if no alias matches."""
    alias = find_column(df.columns, column)
    if alias is None:
        raise MissingColumnError(
            f"No column for {column}; tried {', '.join(get_aliases(column))}."
        )
    return alias


def standardize_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Resolve each of `columns` in `df` and copy aliased columns to their standard names."""
    resolved = {column: require_column(df, column) for column in columns}
    copies = {
        column: df[alias] for column, alias in resolved.items() if alias != column
    }
    return df.withColumns(copies) if copies else df
