"""Insurance business rules: warning flags, age bands, coverage periods and the rate card.

Rules without arguments read the standard columns of the policy or claim master.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    date_add,
    date_diff,
    expr,
    lit,
    when,
)

from ratewright.functions.columns import ColumnOrName, clip, to_indicator, named

# Default reporting cutoff date, which jobs can override.
AS_OF = date(2026, 3, 3)

# Thresholds for flagging late reports (exclusive), large claims (exclusive) and fast reports (inclusive).
LATE_REPORT_DAYS = 15
LARGE_CLAIM_AMOUNT = 4000
FAST_REPORT_DAYS = 3

# Claims and policies at or above this fraud probability are referred for investigation.
ALERT_PROBABILITY = 0.5

# Age bands with their inclusive upper bounds. Ages below 17 have no band.
MIN_BANDED_AGE = 17
AGE_BANDS = {
    "18-24": 25,
    "25-34": 35,
    "35-44": 45,
    "45-54": 55,
    "55-64": 65,
    "65-74": 75,
    "75+": 90,
}

DAYS_PER_POLICY_MONTH = 30


def late_report_flag(
    delay: ColumnOrName = "claim_report_delay_days",
    threshold_days: int = LATE_REPORT_DAYS,
) -> Column:
    return to_indicator(named(delay) > threshold_days)


def large_and_fast_flag(
    amount: ColumnOrName,
    delay: ColumnOrName = "claim_report_delay_days",
    amount_threshold: float | None = LARGE_CLAIM_AMOUNT,
    max_delay_days: int = FAST_REPORT_DAYS,
) -> Column:
    return to_indicator(
        (named(amount) > amount_threshold) & (named(delay) <= max_delay_days)
    )


def band(column: ColumnOrName, upper_bounds: dict[str, float]) -> Column:
    """Return the label of the first band whose upper bound is at least the value, or null if there is none."""
    column = named(column)
    return coalesce(
        *[when(column <= bound, label) for label, bound in upper_bounds.items()]
    )


def age_band() -> Column:
    return when(col("age") >= MIN_BANDED_AGE, band("age", AGE_BANDS))


def exposure_years() -> Column:
    return col("policy_duration_months") / 12.0


def coverage_end(as_of: date = AS_OF) -> Column:
    """Return the coverage end date, capped at `as_of`."""
    start_date = col("policy_start_date")
    term_days = col("policy_duration_months").cast("bigint") * DAYS_PER_POLICY_MONTH
    ends_after_cutoff = term_days > date_diff(lit(as_of), start_date)
    return when(ends_after_cutoff, as_of).otherwise(
        date_add(start_date, term_days.try_cast("int"))
    )


# Rate card formulas, each given as (base value, weights by numeric column, surcharges by SQL condition).
TARIFF_PREMIUM = (
    400.0,
    {"vehicle_power": 5.0, "bonus_malus": 300.0, "accident_rate_region": 150.0},
    {"coverage_type = 'full'": 200.0, "coverage_type = 'premium'": 100.0},
)
TARIFF_FREQUENCY = (
    0.05,
    {
        "vehicle_power": 0.002,
        "bonus_malus": 0.01,
        "accident_rate_region": 0.5,
        "annual_mileage": 0.00002,
    },
    {},
)
INJURY_PROBABILITY = (0.05, {"vehicle_power": 0.001}, {})
POLICE_REPORT_PROBABILITY = (
    0.7,
    {},
    {
        "injury_involved": 0.1,
        f"claim_amount > {LARGE_CLAIM_AMOUNT}": 0.1,
        f"claim_report_delay_days > {LATE_REPORT_DAYS}": -0.15,
    },
)
FRAUD_SCORE = (
    0.02,
    {"claim_amount": 0.00001, "fraud_rate_region": 1.0},
    {
        f"claim_report_delay_days > {LATE_REPORT_DAYS}": 0.02,
        "NOT police_report_filed": 0.03,
    },
)
MIN_TARIFF_PREMIUM = 300.0
MIN_TARIFF_FREQUENCY = 0.01
MAX_INJURY_PROBABILITY = 0.3

# Multipliers applied to the regional average repair cost, by SQL condition.
REPAIR_COST_FACTORS = {
    "vehicle_type = 'SUV'": 1.2,
    "vehicle_type = 'sports_car'": 1.5,
    "injury_involved": 2.0,
}


def _build_rate_expr(
    base: float, weights: dict[str, float], surcharges: dict[str, float]
) -> Column:
    terms = [col(name) * weight for name, weight in weights.items()]
    terms += [
        when(expr(condition), amount).otherwise(0.0)
        for condition, amount in surcharges.items()
    ]
    return sum(terms, lit(base))


def tariff_premium() -> Column:
    """Return the annual premium from the rate card, rounded to cents."""
    return bround(clip(_build_rate_expr(*TARIFF_PREMIUM), MIN_TARIFF_PREMIUM), 2)


def tariff_frequency() -> Column:
    """Return the expected claim frequency from the rate card."""
    return clip(_build_rate_expr(*TARIFF_FREQUENCY), MIN_TARIFF_FREQUENCY)


def severity_scale() -> Column:
    """Return the claim severity scale: the regional average repair cost times the applicable factors."""
    scale = col("average_repair_cost_region")
    for condition, factor in REPAIR_COST_FACTORS.items():
        scale = scale * when(expr(condition), factor).otherwise(1.0)
    return scale


def injury_probability() -> Column:
    return clip(_build_rate_expr(*INJURY_PROBABILITY), 0.0, MAX_INJURY_PROBABILITY)


def police_report_probability() -> Column:
    return _build_rate_expr(*POLICE_REPORT_PROBABILITY)


def fraud_score() -> Column:
    """Return the uncalibrated probability that a claim is fraudulent."""
    return _build_rate_expr(*FRAUD_SCORE)
