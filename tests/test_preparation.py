from datetime import date

import pytest

from ratewright.errors import UnsuitableDataError
from ratewright.insurance.modeling import build_dataset
from ratewright.operators.cleaning import deduplicate_and_impute
from ratewright.operators.encoding import FeatureLayout
from ratewright.plans import preparation
from tests.compare import to_sorted_pandas, output


def test_imputes_nulls_with_median_smallest_mode_or_unknown(spark):
    df = spark.createDataFrame(
        [
            (1, "b", None, None, True),
            (1, "b", None, None, True),
            (4, "a", None, None, True),
            (None,) * 5,
        ],
        "`a.number` int, text string, no_text string, no_number double, truth boolean",
    )
    assert sorted(deduplicate_and_impute(df).collect()) == [
        (1.0, "b", "Unknown", None, True),
        (2.5, "a", "Unknown", None, True),
        (4.0, "a", "Unknown", None, True),
    ]


def test_mode_imputation_supports_placeholder_dates(spark):
    df = spark.range(3).selectExpr("id", "IF(id = 0, NULL, DATE '0001-01-01') AS day")
    assert deduplicate_and_impute(df).where("day = DATE '0001-01-01'").count() == 3


def test_one_hot_separates_levels_that_differ_only_in_case(spark):
    df = spark.createDataFrame(
        [(1, "Audi"), (2, "SUV"), (3, "suv"), (4, None), (5, "v.a`n")],
        "id int, type string",
    )
    encoded_df = FeatureLayout.fit(df, (), ["type"]).one_hot(df)
    assert encoded_df.columns == ["id", "type_SUV", "type_suv_2", "type_v.a`n"]
    assert sorted(encoded_df.collect()) == [
        (1, 0, 0, 0),
        (2, 1, 0, 0),
        (3, 0, 1, 0),
        (4, 0, 0, 0),
        (5, 0, 0, 1),
    ]
    assert (
        FeatureLayout.fit(df, (), ["type"], drop_first=False).one_hot(df).columns[1]
        == "type_Audi"
    )


def test_aligns_mismatched_schema_to_training_features(spark):
    layout = FeatureLayout(
        ("truth", "typed", "absent"),
        {"region": ("b", "c"), "lacking": ("x",), "single": ()},
    )
    columns = ["truth", "typed", "region", "single"]
    df = spark.createDataFrame(
        [(True, "2.5", "c", "s"), (None, "n/a", "new", "s")], columns
    )
    assert [row[0] for row in df.select(layout.features(df)).collect()] == [
        [1, 2.5, 0, 0, 1, 0],
        [0] * 6,
    ]


def test_encoding_rejects_high_cardinality_column(spark, spark_settings):
    spark_settings({"spark.ratewright.maxLevels": "10"})
    with pytest.raises(UnsuitableDataError, match="more than 10 levels"):
        FeatureLayout.fit(
            spark.range(11).selectExpr("string(id) AS name"), (), ["name"]
        )


def test_indicator_names_are_saved_in_order(spark, odd_book, tmp_path):
    encoded_df = preparation.broker_one_hot(spark, odd_book, output_dir=tmp_path)
    names = to_sorted_pandas(output(spark, tmp_path, "broker_indicators"), "position")[
        "indicator"
    ].tolist()
    assert len(names) == len(encoded_df.first().indicators)
    assert (names[0], names[-1]) == ("region_North", "vehicle_type_suv")


def test_modeling_dataset_is_written_without_string_columns(spark, odd_book, tmp_path):
    df = preparation.modeling_dataset(spark, odd_book, output_dir=tmp_path)
    encoded_df = output(spark, tmp_path, "encoded_policies")
    assert "string" not in dict(encoded_df.dtypes).values()
    assert (
        encoded_df.where("vehicle_type_sedan_2 = 1").count()
        == df.where("vehicle_type = 'sedan'").count()
    )


def test_build_dataset_adds_missing_keys_and_default_columns(spark):
    policies = spark.createDataFrame([("North",)] * 4, ["region"])
    claims = spark.createDataFrame([("hail",)] * 9, ["cause"])
    pdf = to_sorted_pandas(build_dataset(policies, claims).rows, "policy_id")
    assert pdf.pop("policy_id").tolist() == [0, 1, 2, 3]
    assert pdf.pop("number_of_claims").sum() == 9
    assert (pdf.pop("annual_premium") == 1000).all()
    assert (pdf.drop(columns="region") == 0).all(axis=None)


def test_vehicle_age_uses_as_of_date_and_imputes_median_year(spark):
    policies = spark.createDataFrame(
        [("A", 2000), ("B", 2012), ("C", None)], "policy_no string, vehicle_year int"
    )
    dataset = build_dataset(
        policies, spark.createDataFrame([], "policy_id bigint"), as_of=date(2010, 6, 1)
    )
    assert to_sorted_pandas(dataset.rows, dataset.key)["vehicle_age"].tolist() == [
        10,
        0,
        2010 - 2006,
    ]
