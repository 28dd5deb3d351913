import numpy as np
import pyarrow as pa
import pytest

from ratewright.errors import IntegrityError, MissingColumnError, MissingSourceError
from ratewright.insurance import studies
from ratewright.operators.joins import join_parents, require_parents
from ratewright.plans import exploration, rating, rating_sql, warehouse, warehouse_sql
from ratewright.sources.readers import Sources
from tests import books
from tests.compare import assert_same_rows, to_sorted_pandas, output, run_sql

SOURCE_TABLES = ("customers", "policies", "claims", "external_risk_factors")


def test_warehouse_build_is_idempotent(spark, odd_book, tmp_path, caplog):
    for _ in range(2):
        warehouse.warehouse_build(spark, odd_book, output_dir=tmp_path)
    for name in ("policy_master", "claim_master", "source_profile", "integrity_report"):
        assert_same_rows(
            output(spark, tmp_path, name),
            run_sql(odd_book, getattr(warehouse_sql, name.upper())),
        )
    assert "Integrity check duplicate_claim_id failed for 430 rows" in caplog.text


def test_csv_sources_produce_same_claim_master(spark, small_book, tmp_path):
    tables = {
        name: to_sorted_pandas(books.read(small_book, name)).replace("", None)
        for name in SOURCE_TABLES
    }
    for name, pdf in tables.items():
        pdf[pdf.columns[::-1]].to_csv(tmp_path / f"{name}.csv", index=False)
    arrow_tables = {
        name: pa.Table.from_pandas(pdf, books.table(name, []).schema)
        for name, pdf in tables.items()
    }
    expected = run_sql(
        books.write(tmp_path / "typed", **arrow_tables), warehouse_sql.CLAIM_MASTER
    )
    assert_same_rows(warehouse.claim_master(spark, tmp_path), expected)


def test_sources_normalize_column_names_and_preserve_extra_columns(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        "visits,driver_age,customer_id,bonus_malus\n3,40.0,1,inf\n4,old,2,NA\n"
    )
    customers = Sources(spark, tmp_path).customers
    assert customers.dtypes == [
        ("customer_id", "bigint"),
        ("age", "int"),
        ("bonus_malus", "double"),
        ("visits", "int"),
    ]
    assert customers.collect() == [(1, 40, None, 3), (2, None, None, 4)]


def test_read_fails_on_non_integer_key(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("customer_id\nC-17\n")
    with pytest.raises(
        Exception, match="customer_id must be a whole number, but holds C-17"
    ):
        Sources(spark, tmp_path).customers.collect()


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="customers.csv"):
        warehouse.warehouse_build(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "name", "key"),
    [
        (warehouse.policy_master, "customers", "customer_id"),
        (warehouse.claim_master, "policies", "policy_id"),
        (warehouse.warehouse_build, "external_risk_factors", "region"),
    ],
)
def test_build_fails_on_duplicate_lookup_key(spark, tmp_path, job, name, key):
    tables = books.edge_case_tables()
    input_dir = books.write(
        tmp_path, **tables | {name: tables[name] + tables[name][:2]}
    )
    with pytest.raises(IntegrityError, match=f"{key} in 2 rows"):
        job(spark, input_dir, output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_strict_mode_fails_on_unmatched_foreign_key(spark, odd_book):
    with pytest.raises(IntegrityError, match="customer_id"):
        warehouse.source_sanity_report(spark, odd_book, strict=True)


def test_strict_lookup_requires_parent_for_every_row(spark):
    parent_df = spark.range(3).selectExpr("id", "2 * id AS twice")
    require_parents(spark.range(2), parent_df, "id")
    assert sorted(join_parents(spark.range(2), parent_df, "id").collect()) == [
        (0, 0),
        (1, 2),
    ]
    with pytest.raises(IntegrityError, match="2 rows"):
        require_parents(spark.range(5), parent_df, "id")


def test_source_profile_writes_preview_of_each_source(spark, odd_book, tmp_path):
    warehouse.source_profile(spark, odd_book, output_dir=tmp_path)
    assert [
        output(spark, tmp_path, f"{name}_preview").count() for name in SOURCE_TABLES
    ] == [5] * 4


def test_tariff_matches_rate_card_rounded_to_cents(spark, book):
    actual = to_sorted_pandas(rating.policy_tariff(spark, book), "policy_id")
    unrounded = to_sorted_pandas(
        run_sql(book, rating_sql.POLICY_TARIFF_BEFORE_CENTS), "policy_id"
    )
    np.testing.assert_allclose(
        actual["tariff_frequency"], unrounded["tariff_frequency"]
    )
    np.testing.assert_allclose(
        actual["tariff_premium"], unrounded["tariff_premium"], atol=0.005 + 1e-9, rtol=0
    )
    np.testing.assert_array_equal(
        actual["tariff_premium"], actual["tariff_premium"].round(2)
    )


def test_exploratory_report_writes_chart_data(spark, odd_book, tmp_path):
    exploration.exploratory_report(spark, odd_book, output_dir=tmp_path)
    for name in (
        "portfolio_density_curves",
        "severity_gamma_qq",
        "fraud_delay_density",
        "portfolio_histograms",
    ):
        assert_same_rows(
            output(spark, tmp_path, name), getattr(exploration, name)(spark, odd_book)
        )


def test_exploratory_report_fails_fast_on_missing_column(spark, odd_book, tmp_path):
    tables = {name: books.read(odd_book, name) for name in SOURCE_TABLES}
    input_dir = books.write(
        tmp_path,
        **tables | {"policies": tables["policies"].drop_columns("inflation_index")},
    )
    with pytest.raises(
        MissingColumnError,
        match="tried inflation, inflation_rate, cpi, inflation_index",
    ):
        exploration.exploratory_report(spark, input_dir, output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_portfolio_overview_accepts_column_aliases(spark):
    schema = "exposure double, num_claims int, incurred_loss double, net_premium double, is_fraud boolean"
    master_df = spark.createDataFrame(
        [(2.0, 1, 900.0, 1000.0, True), (0.0, 3, 50.0, 0.0, False)], schema
    )
    assert studies.portfolio_overview(master_df).collect() == [
        (2, 1.0, 0.5, 500.0, 0.9, 0.5, True)
    ]
