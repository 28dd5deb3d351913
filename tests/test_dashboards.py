import csv

import pytest

from ratewright.errors import MissingSourceError, SettingsError, UnsuitableDataError
from ratewright.insurance import dashboard
from ratewright.insurance.pricing import (
    business_case,
    with_pure_premium,
    with_risk_segments,
)
from ratewright.plans import dashboards, dashboards_sql, pricing
from tests import books
from tests.compare import assert_same_rows, to_sorted_pandas, output, run_sql


def scored_book(directory, frequencies, premiums=None) -> str:
    rows = [
        {
            "book_policy_id": key,
            "expected_claim_frequency": rate,
            "expected_claim_severity": 1000.0,
            "premium": premium,
        }
        for key, (rate, premium) in enumerate(
            zip(frequencies, premiums or [500.0] * len(frequencies), strict=True)
        )
    ]
    return books.write(directory, scored_portfolio=rows)


@pytest.mark.parametrize(
    ("frequencies", "premiums"),
    [
        ([0.1, 0.2, 0.3], None),
        ([0.1, 0.2, 0.2, 0.3], None),
        ([0.2] * 998 + [0.1, 0.3, None], None),
        ([0.25, 0.5, 1.0, 2.0, None], [250.0, 500.0, 1000.0, 0.0, 1.0]),
        ([0.1, 0.2, 0.2, None], None),
    ],
    ids=["three", "four", "mostly tied", "by pure premium", "too few values"],
)
def test_terciles_match_full_ranking(spark, tmp_path, frequencies, premiums):
    input_dir = scored_book(tmp_path, frequencies, premiums)
    assert_same_rows(
        dashboards.dashboard_table(spark, input_dir),
        run_sql(input_dir, dashboards_sql.DASHBOARD_TABLE),
    )


def test_display_columns_are_preserved_and_missing_region_defaults_to_all(spark):
    display_values = {
        "annual_premium": 5.0,
        "pure_premium": 1.0,
        "expected_loss_ratio": 9.0,
        "risk_segment": "Gold",
    }
    df = spark.createDataFrame(
        [
            display_values
            | {"premium": 7.0, "vehicle_type": "bus", "vehicle_type_sedan": True}
        ]
    )
    row = dashboard.table(
        dashboard.FilterSelection().apply(dashboard.build_view(df))
    ).first()
    assert row.asDict() == display_values | {
        "policy_id": 0,
        "region": "all",
        "vehicle_type": "bus",
    }


def test_filtered_export_round_trips(spark, odd_book, tmp_path):
    filtered_df = dashboards.dashboard_filtered_export(
        spark, odd_book, output_dir=tmp_path, vehicle_types=None
    )
    assert filtered_df.select("region").distinct().count() == len(books.REGIONS)
    assert_same_rows(
        output(spark, tmp_path, "filtered_policies"), filtered_df, tolerance=0
    )


def test_scatter_and_csv_export_contain_all_filtered_policies(
    spark, small_book, tmp_path
):
    settings = {"output_dir": tmp_path, "export_dir": tmp_path / "export"}
    policy_count = (
        dashboards.pricing_dashboard_refresh(spark, small_book, **settings)
        .first()
        .policy_count
    )
    lines_per_file = (
        path.read_text().splitlines() for path in (tmp_path / "export").glob("*.csv")
    )
    csv_rows = [row for lines in lines_per_file for row in csv.DictReader(lines)]
    exported = {
        int(row["book_policy_id"]): float(row["pure_premium"]) for row in csv_rows
    }
    points = (
        output(spark, tmp_path, "premium_scatter")
        .select("book_policy_id", "pure_premium")
        .collect()
    )
    assert len(points) == policy_count > 500 and dict(points) == exported
    with pytest.raises(SettingsError, match="never overwrites"):
        dashboards.dashboard_filtered_export(spark, small_book, **settings)


def test_empty_selection_warns_and_returns_no_kpis(spark, odd_book, caplog):
    assert dashboards.pricing_dashboard_refresh(spark, odd_book, regions=[]).isEmpty()
    assert "No policy matches" in caplog.text


def test_filters_apply_to_all_panels(spark, odd_book, tmp_path):
    settings = {
        "locations": ["absent", "scored_portfolio"],
        "regions": ["North"],
        "min_age": 30,
        "segments": ["High"],
    }
    count = (
        dashboards.pricing_dashboard_refresh(
            spark, odd_book, output_dir=tmp_path, **settings
        )
        .first()
        .policy_count
    )
    reference = to_sorted_pandas(run_sql(odd_book, dashboards_sql.DASHBOARD_TABLE))
    assert (
        count
        == len(
            reference.query(
                "region == 'North' and age >= 30 and risk_segment == 'High'"
            )
        )
        > 0
    )
    for panel, num_views in {
        "pure_premium_boxes": 1,
        "pure_premium_histogram": 1,
        "group_means": 3,
    }.items():
        assert (
            to_sorted_pandas(output(spark, tmp_path, panel))["policy_count"].sum()
            == num_views * count
        )
    row_counts = {
        "filtered_policies": count,
        "premium_scatter": count,
        "price_simulation": 41,
        "loss_histogram": 80,
    }
    assert {
        name: output(spark, tmp_path, name).count() for name in row_counts
    } == row_counts


def test_missing_source_error_lists_all_searched_locations(spark, tmp_path):
    with pytest.raises(MissingSourceError, match=r"first\.parquet.*second\.csv"):
        dashboards.pricing_dashboard_refresh(
            spark, tmp_path, locations=["first", "second.csv"]
        )


def test_portfolio_monitor_applies_filters_and_writes_histograms(
    spark, odd_book, tmp_path
):
    settings = {"regions": ["Öst"], "segments": ["Low"]}
    kpis_df = dashboards.portfolio_monitor_refresh(
        spark, odd_book, output_dir=tmp_path, **settings
    )
    reference = to_sorted_pandas(run_sql(odd_book, dashboards_sql.DASHBOARD_TABLE))
    assert (
        kpis_df.first().policy_count
        == len(reference.query("region == 'Öst' and risk_segment == 'Low'"))
        > 0
    )
    row_counts = {
        "premium_histogram": 30,
        "stressed_pure_premium_histograms": 450,
        "segment_sizes": 1,
    }
    assert {
        name: output(spark, tmp_path, name).count() for name in row_counts
    } == row_counts


def test_duplicate_quartiles_raise_for_exact_but_not_approximate_segments(
    spark, tmp_path
):
    input_dir = scored_book(tmp_path, [0.1] + [0.2] * 8 + [0.3])
    for job in (
        pricing.policy_risk_segments,
        pricing.segment_profitability,
        pricing.business_impact_report,
    ):
        with pytest.raises(UnsuitableDataError, match="coincide"):
            job(spark, input_dir)
    segment_counts = dict(
        pricing.approx_risk_segments(spark, input_dir)
        .groupBy("risk_segment")
        .count()
        .collect()
    )
    assert segment_counts == {"Low Risk": 9, "Very High Risk": 1}


@pytest.mark.parametrize(
    ("signal", "savings"),
    [
        ("fraud_probability", 110),
        ("fraud_score", 100),
        ("fraud_count_per_policy", 110),
        ("x", None),
    ],
)
def test_business_case_uses_available_fraud_signal(spark, caplog, signal, savings):
    columns = [
        "expected_claim_frequency",
        "expected_claim_severity",
        "premium",
        "total_loss",
        signal,
    ]
    df = spark.createDataFrame(
        [(0.2, 1500.0, 1200.0, 10.0, 0.9), (0.5, 2300.0, 1800.0, 100.0, 1.0)], columns
    )
    report = business_case(
        with_risk_segments(with_pure_premium(df)), model_cost=10
    ).first()
    assert (report.total_expected_loss, report.new_premium) == pytest.approx(
        (300 + 1150, 1200 + 1980)
    )
    assert (report.fraud_savings, report.fraud_roi) == (
        savings,
        savings and savings / 10,
    )
    assert ("no fraud signal" in caplog.text) == (savings is None)
