import numpy as np
import pandas as pd
from pyspark.sql.functions import lit, spark_partition_id

from ratewright.operators import ordering
from ratewright.plans import preparation, rating, rating_sql
from ratewright.sources.scratch import small_table
from tests import books
from tests.compare import assert_same_rows, to_sorted_pandas, run_sql


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(5000).selectExpr("string(id % 7) AS name", "id")
    numbered_pdf = to_sorted_pandas(
        ordering.with_row_number(df, ["name", "id"], "number"), "name", "id"
    )
    assert numbered_pdf["number"].tolist() == list(range(5000))


def test_running_counts_match_pandas_cumsum(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "name": rng.choice(["a", "b"], 3000),
            "x": rng.choice([0.0, -0.0, *rng.normal(size=4)], 3000),
        }
    )
    pdf.loc[::2, "x"] = rng.normal(size=1500)
    for group_cols in ([], ["name"]):
        counts_df = ordering.running_counts(
            spark.createDataFrame(pdf), "x", {"n": lit(True)}, group_cols
        )
        actual = to_sorted_pandas(counts_df, *group_cols, "x")
        expected = pdf.assign(book=0).groupby(["book", *group_cols, "x"]).size()
        groups = expected.groupby(["book", *group_cols])
        assert actual["n"].tolist() == expected.tolist()
        assert actual["n_below"].tolist() == (groups.cumsum() - expected).tolist()
        assert actual["n_total"].tolist() == groups.transform("sum").tolist()


def test_previous_claim_counts_match_sql_for_hot_keys(spark, odd_book, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_HOT_GROUP", 1)
    expected = run_sql(odd_book, rating_sql.PREVIOUS_CLAIM_COUNTS)
    assert_same_rows(rating.previous_claim_counts(spark, odd_book), expected)


def test_repeat_rows_spreads_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "COPIES_PER_TASK", 10)
    df = small_table(
        spark, [(None,), (-2,), (0,), (1,), (10,), (11,), (995,)], "times int"
    )
    repeated_pdf = to_sorted_pandas(
        ordering.repeat_rows(df, "times", "copy").withColumn(
            "task", spark_partition_id()
        ),
        "copy",
    )
    expected = {times: list(range(1, times + 1)) for times in (1, 10, 11, 995)}
    assert repeated_pdf.groupby("times")["copy"].agg(list).to_dict() == expected
    assert repeated_pdf["task"].value_counts().max() < 300


def test_surrogate_keys_are_contiguous_and_preserve_rows(spark, book):
    keyed_policies = preparation.surrogate_policy_keys(spark, book).toArrow()
    assert sorted(keyed_policies["policy_id"].to_pylist()) == list(
        range(len(keyed_policies))
    )
    assert_same_rows(
        keyed_policies.drop_columns("policy_id"), books.read(book, "broker_policies")
    )


def test_surrogate_keys_do_not_depend_on_partitioning(spark, odd_book, spark_settings):
    df = spark.read.parquet(f"{odd_book}/broker_policies.parquet")
    expected = ordering.with_surrogate_key(df, "key").toArrow()
    spark_settings({"spark.sql.shuffle.partitions": "23"})
    assert_same_rows(ordering.with_surrogate_key(df.repartition(5), "key"), expected)
