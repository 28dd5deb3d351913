"""Check jobs against hand-calculated results on a small synthetic dataset of boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import log, sqrt

import pytest

from ratewright import cli
from tests import books

NEW_YEAR = date(2025, 1, 1)
AS_OF = date(2026, 3, 3)
LAST_COVERED = date(2025, 12, 27)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


BOOK = {
    "external_risk_factors": rows(
        "region fraud_rate_region average_repair_cost_region region_risk_index",
        ("North", 0.01, 1000, 1),
        ("South", 0.02, 2000, 2),
    ),
    "customers": rows(
        "customer_id age region bonus_malus",
        (1, 17, "North", 1),
        (2, 25, "North", 0.5),
        (3, 90, "South", 1),
        (4, 91, "north", None),
    ),
    "policies": rows(
        "policy_id customer_id policy_start_date policy_duration_months vehicle_type vehicle_power vehicle_age "
        "annual_premium inflation_index economic_index",
        (1, 1, NEW_YEAR, 12, "SUV", 100, 2, 1000, 1, 1),
        (2, 2, date(2026, 1, 1), 6, "sports_car", 300, 1, 2000, 2, 2),
        (3, 3, NEW_YEAR, 24, "sedan", None, 1, 0, 3, 1),
        (4, 4, NEW_YEAR, 0, "SUV", 50, 3, 500, 3, 1),
    ),
    "claims": rows(
        "claim_id policy_id claim_date claim_amount claim_report_delay_days injury_involved police_report_filed "
        "fraud_label",
        (1, 1, LAST_COVERED, 4000, 15, False, True, 0),
        (1, 1, LAST_COVERED, 4000, 15, False, True, 0),
        (2, 1, date(2025, 12, 28), 5000, 16, True, False, 1),
        (3, 2, AS_OF, 1000, None, None, None, 0),
        (4, 3, None, None, 0, None, None, None),
        (5, 99, None, 6000, 30, None, None, 1),
    ),
    "broker_policies": rows(
        "policy_number region age vehicle_type vehicle_year coverage_type annual_mileage premium",
        ("A", "South", 30, "sedan", "2020", "basic", 100, 100),
        ("A", "South", 30, "sedan", "2020", "basic", 100, 100),
        ("B", None, None, "suv", "n/a", None, None, None),
        ("C", "north", 41, None, "2030", None, 300, 300),
    ),
    "broker_claims": rows(
        "claim_id policy_no incident_date claim_report_date claim_amount",
        (1, "A", "2025-01-01", "2025-02-01", 300),
        (2, "C", "2025-01-01", "2025-01-08", 600),
        (None, "C", None, None, 1000),
        (3, "a", "2020-01-01", "2020-01-01", 9000),
    ),
    "scored_portfolio": rows(
        "book_policy_id region age premium vehicle_type_city_car vehicle_type_sedan number_of_claims "
        "total_claim_amount fraud_label expected_claim_frequency expected_claim_severity fraud_probability",
        (1, "North", 30, 100, False, True, 0, 0, 0, 0.125, 800, 0.49),
        (2, "North", 40, 100, None, True, 2, 1000, 1, 0.25, 800, 0.5),
        (3, "South", 50, 100, False, False, 1, 400, 0, 0.5, 800, 0.9),
        (4, None, 60, 0, True, True, 3, 3000, 1, 1, 800, 1),
    ),
}


def single_value_box_stats(value: float) -> tuple:
    return 1, *[value] * 5, 0


# Maps each job to a SQL fragment selecting the part of its result to check, and the expected rows.
SELECT_ALL = "* FROM {result}"
EXPECTED_RESULTS = {
    "regional_loss_summary": (
        SELECT_ALL,
        [
            ("North", 2, 4, 1, 3000, 14_000, 6.75),
            ("South", 1, 1, 0, 0, 0, None),
            ("north", 1, 0, 0, 500, 0, 0),
        ],
    ),
    "broker_modeling_dataset": (
        SELECT_ALL,
        [
            ("A", 100, 6, 1, 300, 300, 3, log(301), 31, 1, 0, 0),
            ("B", 200, 3, 0, 0, 0, 0, 0, 7, 0, 0, 0),
            ("C", 300, 0, 1, 1600, 800, 8 / 3, log(801), 7, 0, 1, 1),
        ],
    ),
    "broker_policy_cleaning": (
        SELECT_ALL,
        [
            ("A", "South", 30, "sedan", "2020", "basic", 100, 100),
            ("B", "South", 35.5, "suv", "n/a", "basic", 200, 200),
            ("C", "north", 41, "sedan", "2030", "basic", 300, 300),
        ],
    ),
    "scoring_alignment": (
        SELECT_ALL,
        [("A", [30, 100, 0, 1, 0, 1, 0])] * 2
        + [("B", [0] * 7), ("C", [41, 300, 0, 0, 1, 0, 0])],
    ),
    "claim_rule_scores": (
        SELECT_ALL,
        [
            (1, 1200, 0.15, 0.7, 0.07),
            (2, 2400, 0.15, 0.75, 0.13),
            (3, 1500, 0.3, 0.7, 0.04),
            (4, 2000, None, 0.7, None),
            (5, None, None, 0.65, None),
        ],
    ),
    "fraud_rate_calibration": (
        SELECT_ALL,
        [(1, 0.07, -0.03, 0.04), (2, 0.13, -0.03, 0.1), (3, 0.04, -0.03, 0.01)],
    ),
    "coverage_periods": (
        SELECT_ALL,
        [
            (1, LAST_COVERED, 360, 2, 1),
            (2, AS_OF, 61, 1, 0),
            (3, AS_OF, 426, 0, 0),
            (4, NEW_YEAR, 1, 0, 0),
        ],
    ),
    "previous_claim_counts": (
        "claim_id, number_of_previous_claims FROM {result}",
        [(1, 0), (2, 1), (3, 0), (4, 0), (5, 0)],
    ),
    "policy_claim_expansion": (
        SELECT_ALL,
        [
            (2, 1, "North", 500),
            (2, 2, "North", 500),
            (3, 1, "South", 400),
            *((4, n, None, 1000) for n in (1, 2, 3)),
        ],
    ),
    "frequency_by_factor": (
        SELECT_ALL + " WHERE policy_count > 0 OR factor != 'age_band'",
        [
            ("age_band", "75+", 1, 0.5, 1),
            ("age_band", "18-24", 2, 2.5, 2),
            ("vehicle_type", "sedan", 1, 0.5, 1),
            ("vehicle_type", "sports_car", 1, 2, 2),
            ("vehicle_type", "SUV", 1, 3, 3),
            ("region", "South", 1, 0.5, 1),
            ("region", "North", 2, 2.5, 2),
            ("region", "north", 0, None, 3),
            ("bonus_malus", "1.00", 2, 1.75, 1),
            ("bonus_malus", "0.50", 1, 2, 2),
        ],
    ),
    "frequency_box_stats": (
        "* EXCEPT (factor) FROM {result} WHERE factor = 'age_band'",
        [("18-24", 2, 2.25, 2.5, 2.75, 2, 3, 0), ("75+", *single_value_box_stats(0.5))],
    ),
    "claim_count_dispersion": (
        "dispersion, overdispersed FROM {result}",
        [(4.75 / 3 / 1.25, False)],
    ),
    "policy_correlation_matrix": (
        "pair_count, correlation FROM {result} WHERE variable_a = 'loss_ratio' AND variable_b = 'inflation_index'",
        [(3, -13 / sqrt(217))],
    ),
    "economic_sensitivity": (
        SELECT_ALL,
        [
            ("inflation_index", 3, -6.5, 17.5, -13 / sqrt(217), False),
            ("region_risk_index", 3, -2, 4.5, -4 / sqrt(19), False),
        ],
    ),
    "severity_moments": (
        SELECT_ALL,
        [(5, 4000, 4000, 1000 * sqrt(3.5), -3.6 / 2.8**1.5, 2.5, False)],
    ),
    "severity_histograms": (
        "measure, bin, claim_count FROM {result} WHERE claim_count > 0 AND bin NOT IN (0, 34)",
        [("raw", 21, 2), ("raw", 28, 1), ("log", 27, 2), ("log", 31, 1)],
    ),
    "fraud_amount_box_stats": (
        SELECT_ALL,
        [
            (0, 3, 2500, 4000, 4000, 1000, 4000, 0),
            (1, 2, 5250, 5500, 5750, 5000, 6000, 0),
        ],
    ),
    "fraud_rate_by_group": (
        "level, fraud_rate FROM {result} WHERE fraud_rate IS NOT NULL",
        [("North", 0.25), ("SUV", 1 / 3), ("sports_car", 0)],
    ),
    "fraud_median_gaps": (
        "sort_array(array(*)) FROM {result}",
        [([8, 15, 23, 1500, 4000, 5500],)],
    ),
    "frequency_design": (
        SELECT_ALL,
        [
            (1, 3, 0, 17, 2, 100, 1, 1, 17, 200, 1, [0]),
            (2, 1, log(0.5), 25, 1, 300, 0.5, 2, 12.5, 300, 1, [1]),
        ],
    ),
    "frequency_score_metrics": (
        SELECT_ALL,
        [
            (
                4,
                4.375 / 4,
                sqrt(7.328125 / 4),
                (7 * log(2) + 3 * log(3) - 4.125) / 2,
                10 / 9,
                False,
            )
        ],
    ),
    "severity_score_metrics": (
        SELECT_ALL,
        [(3, 300, sqrt(290_000 / 3), 60, 800, 1900 / 3)],
    ),
    "fraud_score_metrics": (SELECT_ALL, [(2, 1, 0, 1, 0.75, 2 / 3, 1, 0.8, 0.75)]),
    "pricing_histograms": (
        SELECT_ALL + " WHERE policy_count > 0 AND bin BETWEEN 1 AND 28",
        [
            ("pure_premium", 4, 100 + 280 / 3, 1),
            ("pure_premium", 12, 380, 1),
            ("expected_loss_ratio", 10, 2, 1),
        ],
    ),
    "pricing_validation": (
        SELECT_ALL,
        [(4, 775, 50 * sqrt(549), 111 / sqrt(28.75 * 532), 3000)],
    ),
    "fraud_savings_by_signal": (
        SELECT_ALL,
        [
            ("probability", 3, 4400, 0.022),
            ("prediction", 1, 3000, 0.015),
            ("observed", 2, 4000, 0.02),
        ],
    ),
    "premium_adjustment_sweep": (
        SELECT_ALL + " WHERE adjustment_pct IN (-20, 10)",
        [(-20, 240, -1200, -1260, 5, 6.25), (10, 330, -1200, -1170, 5, 1500 / 330)],
    ),
    "severity_stress_histograms": (
        "multiplier_pct, bin FROM {result} WHERE policy_count = 1 AND multiplier_pct IN (100, 150)",
        [
            (100, 0),
            (100, 3),
            (100, 8),
            (100, 19),
            (150, 1),
            (150, 5),
            (150, 13),
            (150, 29),
        ],
    ),
    "dashboard_filter_options": (
        "choice, position FROM {result}",
        [("North", 1), ("South", 2), ("city_car", 1), ("sedan", 2), ("unknown", 3)]
        + [("High", 1), ("Low", 2), ("Medium", 3), ("30", 1), ("60", 1)],
    ),
    "dashboard_group_means": (
        "* EXCEPT (dimension) FROM {result}",
        [(level, 2, 100, 1.5, 0.5) for level in ("North", "sedan")]
        + [(level, 1, 100, 4, 0) for level in ("South", "unknown", "High")]
        + [("Low", 1, 100, 1, 0), ("Medium", 1, 100, 2, 1)],
    ),
    "dashboard_box_stats": (
        SELECT_ALL,
        [
            ("sedan", 2, 125, 150, 175, 100, 200, 0),
            ("unknown", *single_value_box_stats(400)),
        ],
    ),
    "dashboard_loss_histogram": (
        SELECT_ALL + " WHERE policy_count > 0",
        [(0, 0, 0, 1), (0, 5, 375, 1), (1, 13, 975, 1), (1, 39, 2925, 1)],
    ),
    "dashboard_kpi_cube": (
        "* EXCEPT (vehicle_type, risk_segment) FROM {result} WHERE vehicle_type IS NULL AND risk_segment IS NULL",
        [
            (None, 3, 100, 700 / 3, 7 / 3, -400),
            ("North", 2, 100, 150, 1.5, -100),
            ("South", 1, 100, 400, 4, -300),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all jobs concurrently, since a single job on so few rows would leave most cores idle."""
    source_dir = books.write(tmp_path_factory.mktemp("by_hand"), **BOOK)

    def run_job(name: str) -> list:
        return spark.sql(
            f"SELECT {EXPECTED_RESULTS[name][0]}",
            result=cli.discover_jobs()[name](spark, source_dir),
        ).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED_RESULTS}


def flat(row: tuple) -> list:
    return [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_calculated_result(results, name):
    unmatched_rows = [flat(row) for row in results[name].result()]
    for expected_row in map(flat, EXPECTED_RESULTS[name][1]):
        assert pytest.approx(expected_row) in unmatched_rows
        unmatched_rows.remove(pytest.approx(expected_row))
    assert not unmatched_rows
