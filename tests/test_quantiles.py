import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.operators import quantiles
from ratewright.operators.quantiles import (
    Position,
    box_statistics,
    exact_quantiles,
    quantile,
    rank_at_least,
)
from ratewright.sources.scratch import small_table
from tests.compare import to_sorted_pandas

PROBABILITIES = (0, 0.001, 0.25, 1 / 3, 0.5, 0.9, 0.9999, 1)
QUANTILE_SPECS = {
    f"at_{index}": quantile("x", probability)
    for index, probability in enumerate(PROBABILITIES)
}


def make_samples(size: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "heavy tail": rng.pareto(0.5, size),
        "a third tied": np.where(rng.random(size) < 1 / 3, 0.25, rng.normal(size=size)),
        "crowded": 1e9 + rng.random(size) * 1e-4,
        "sorted": np.arange(size, dtype=float),
        "two values": (np.arange(size) >= size // 2).astype(float),
    }


def make_grouped_df(spark, groups: dict[str, np.ndarray]):
    pdf = pd.concat(
        [pd.DataFrame({"name": name, "x": values}) for name, values in groups.items()]
    )
    return spark.createDataFrame(pdf)


def assert_exact_quantiles(df, groups: dict[str, np.ndarray]) -> None:
    actual = exact_quantiles(df, QUANTILE_SPECS, ["name"]).collect()
    assert len(actual) == len(groups)
    for name, *values in actual:
        assert values == pytest.approx(
            np.quantile(groups[name], PROBABILITIES), rel=1e-15, abs=1e-15
        ), name


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5]), st.floats(-1e6, 1e6)),
        max_size=12,
    )
)
def test_quantiles_match_numpy_for_small_inputs(spark, values):
    actual = exact_quantiles(
        small_table(spark, [(value,) for value in values], "x double"), QUANTILE_SPECS
    ).collect()[0]
    non_null = [value for value in values if value is not None]
    assert list(actual) == (
        pytest.approx(np.quantile(non_null, PROBABILITIES), abs=1e-9)
        if non_null
        else [None] * len(PROBABILITIES)
    )


def test_quantiles_are_exact_with_sample_based_brackets(spark):
    groups = make_samples(60_000)
    assert_exact_quantiles(make_grouped_df(spark, groups), groups)


def test_oversized_brackets_are_refined_iteratively(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_GATHERED", 500)
    groups = make_samples(20_000)
    assert_exact_quantiles(make_grouped_df(spark, groups), groups)


def test_raises_when_quantile_is_outside_bracket(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MARGIN_DEVIATIONS", 0)
    with pytest.raises(Exception, match="left its bracket"):
        exact_quantiles(
            make_grouped_df(spark, make_samples(60_000)), QUANTILE_SPECS, ["name"]
        ).collect()


def test_approximate_quantiles_cover_all_rows_in_small_and_large_groups(spark):
    df = spark.range(100_003).selectExpr("id < 3 AS is_small", "double(id) AS x")
    large_group, small_group = sorted(
        quantiles.approximate_quantiles(df, "x", [0.5], ["is_small"]).collect()
    )
    assert small_group == (True, 3, [1.0])
    assert (large_group.size, *large_group.quantiles) == (
        100_000,
        pytest.approx(50_000, abs=100),
    )
    assert quantiles.approximate_quantiles(df, "x", [0.5]).first().size == 100_003


def test_quantiles_are_exact_when_groups_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_BROADCAST_GROUPS", 3)
    groups = make_samples(101)
    assert_exact_quantiles(make_grouped_df(spark, groups), groups)


@pytest.mark.parametrize(
    "keys", [[2**60 + key for key in range(300)], [f"K{key:03}" for key in range(300)]]
)
@pytest.mark.parametrize("small_tie", [100, 1000])
def test_rank_at_least_breaks_ties_by_key(spark, monkeypatch, keys, small_tie):
    monkeypatch.setattr(quantiles, "MAX_GATHERED", small_tie)
    values = [None, 1.0, 7.0] + [5.0] * 297
    df = spark.createDataFrame(list(zip(keys, values, strict=True)), ["key", "x"])
    cutoffs = [0, 1, 2, 150, 298, 299]
    predicates = rank_at_least(
        df, [Position("x", str(cutoff)) for cutoff in cutoffs], "key"
    )
    null_row, *ranked_rows = (
        df.select("x", "key", *predicates).orderBy("x", "key").collect()
    )
    assert set(null_row[2:]) == {None}
    assert [list(row[2:]) for row in ranked_rows] == [
        [rank >= cutoff for cutoff in cutoffs] for rank in range(299)
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [-3.5, -3.0, 0.0, 0.0, 1.0, 2.0, 2.0, 5.0, 5.5]
    df = small_table(
        spark,
        [("a", x) for x in values] + [(None, 1.0), ("b", None)],
        "name string, x double",
    )
    assert to_sorted_pandas(
        box_statistics(df, "x", "size", ["name"])
    ).values.tolist() == [["a", 9, 0, 1, 2, -3, 5, 2]]
