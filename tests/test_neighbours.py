import numpy as np
import pandas as pd
import pytest
from ratewright.insurance.designs import FRAUD_TERMS
from ratewright.operators import neighbours
from ratewright.plans import fraud, fraud_sql
from ratewright.sources.scratch import small_table
from tests import brute_force
from tests.compare import to_sorted_pandas, output, run_sql

RNG = np.random.default_rng(6)
POINT_CLOUDS = {
    "stretched": RNG.normal(size=(2500, 6)) * [1000, 50, 10, 1, 1, 0],
    "even": RNG.normal(size=(1500, 12)),
    "lattice": RNG.integers(0, 4, (1500, 4)).astype(float),
    "a third equal": np.vstack([np.ones((600, 3)), RNG.normal(1, 1, (1200, 3))]),
    "all equal": np.ones((700, 2)),
    "three": RNG.normal(size=(3, 2)),
    "one": np.ones((1, 2)),
}


def assert_nearest_neighbours(
    actual: pd.DataFrame, ids: np.ndarray, points: np.ndarray
) -> None:
    actual = actual.set_axis(
        ["id", "rank", "neighbour", "distance"], axis=1
    ).sort_values(["id", "rank"])
    distances = brute_force.distances(points)
    k = min(5, len(points) - 1)
    assert actual["id"].tolist() == np.repeat(ids, k).tolist()
    assert actual["rank"].tolist() == list(range(1, k + 1)) * len(ids)
    assert not actual.duplicated(["id", "neighbour"]).any()
    np.testing.assert_allclose(
        actual["distance"], np.sort(distances, axis=1)[:, :k].ravel(), rtol=1e-12
    )
    pair_distances = distances[
        np.searchsorted(ids, actual["id"]), np.searchsorted(ids, actual["neighbour"])
    ]
    np.testing.assert_allclose(actual["distance"], pair_distances, rtol=1e-12)


def load_fraud_features(book: str) -> tuple[np.ndarray, np.ndarray, int]:
    design = to_sorted_pandas(run_sql(book, fraud_sql.FRAUD_DESIGN), "claim_id")
    fraud_pdf = design[design["fraud_label"] == 1]
    return (
        fraud_pdf["claim_id"].to_numpy(),
        brute_force.feature_matrix(fraud_pdf, FRAUD_TERMS),
        len(design) - len(fraud_pdf),
    )


@pytest.mark.parametrize("name", POINT_CLOUDS)
@pytest.mark.parametrize("points_per_cell", [20, 100_000])
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, name, points_per_cell
):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", points_per_cell)
    points_df = small_table(
        spark,
        enumerate(POINT_CLOUDS[name].tolist()),
        "id bigint, features array<double>",
    )
    assert_nearest_neighbours(
        to_sorted_pandas(neighbours.nearest_neighbours(points_df, 5)),
        np.arange(len(POINT_CLOUDS[name])),
        POINT_CLOUDS[name],
    )


def test_finds_five_nearest_neighbours_per_fraud_claim(spark, book):
    ids, points, _ = load_fraud_features(book)
    assert_nearest_neighbours(
        to_sorted_pandas(fraud.fraud_nearest_neighbours(spark, book)), ids, points
    )


def test_empty_input_returns_no_neighbours(spark, empty_book):
    assert fraud.fraud_nearest_neighbours(spark, empty_book).isEmpty()


def test_smote_interpolates_between_nearest_neighbours(spark, book, tmp_path):
    ids, points, num_legit = load_fraud_features(book)
    synthetic = to_sorted_pandas(
        fraud.fraud_oversampling(spark, book, output_dir=tmp_path)
    )
    base_idx = np.searchsorted(ids, synthetic["base_claim_id"])
    neighbour_idx = np.searchsorted(ids, synthetic["neighbour_claim_id"])
    distances = brute_force.distances(points)
    gap = synthetic["gap"].to_numpy()
    assert (
        len(synthetic) == num_legit - len(ids) and (synthetic["fraud_label"] == 1).all()
    )
    assert (
        distances[base_idx, neighbour_idx] <= np.sort(distances, axis=1)[base_idx, 4]
    ).all()
    np.testing.assert_allclose(
        np.stack(synthetic["features"]),
        points[base_idx] + gap[:, None] * (points[neighbour_idx] - points[base_idx]),
    )
    assert (
        0 <= gap.min() and gap.max() < 1 and gap.mean() == pytest.approx(0.5, abs=0.06)
    )
    assert base_idx.mean() / len(ids) == pytest.approx(0.5, abs=0.06)

    class_counts = sorted(output(spark, tmp_path, "fraud_class_counts").collect())
    assert class_counts == [(0, num_legit, num_legit), (1, len(ids), num_legit)]
    balanced_counts_df = (
        output(spark, tmp_path, "balanced_claims")
        .groupBy("label", "is_synthetic")
        .count()
    )
    assert sorted(balanced_counts_df.collect()) == [
        (0, False, num_legit),
        (1, False, len(ids)),
        (1, True, len(synthetic)),
    ]


def make_labelled_examples(spark, num_negative: int, num_positive: int):
    return spark.range(num_negative + num_positive).selectExpr(
        "id", "array(sin(id)) AS features", f"int(id >= {num_negative}) AS label"
    )
