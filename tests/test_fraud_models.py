import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from ratewright.errors import MissingColumnError, UnsuitableDataError
from ratewright.functions.matrices import to_arrays, to_matrix
from ratewright.insurance.designs import FRAUD_TERMS
from ratewright.insurance.fraud import KEY_FEATURES
from ratewright.models import forest as forests
from ratewright.models import shapley
from ratewright.models.forest import Forest
from ratewright.models.forest_training import ForestSettings, TrainedForest
from ratewright.models.linear import LinearModel
from ratewright.plans import fraud, fraud_sql
from tests import books, brute_force
from tests.compare import assert_same_rows, to_sorted_pandas, output, run_sql


def test_logistic_baseline_reaches_l2_penalised_optimum(spark, book, tmp_path):
    scored = to_sorted_pandas(
        fraud.fraud_logistic_scores(spark, book, output_dir=tmp_path), "claim_id"
    )
    pdf = to_sorted_pandas(run_sql(book, fraud_sql.FRAUD_DESIGN), "claim_id")
    design = brute_force.with_intercept(brute_force.feature_matrix(pdf, FRAUD_TERMS))
    labels = pdf["fraud_label"]
    coefficients = np.array(
        LinearModel.from_table(
            output(spark, tmp_path, "fraud_baseline_model")
        ).coefficients
    )
    weights = len(pdf) / (2 * labels.map(labels.value_counts()))
    np.testing.assert_allclose(
        scored["fraud_probability"], 1 / (1 + np.exp(-design @ coefficients)), rtol=1e-9
    )
    np.testing.assert_allclose(
        design.T @ (weights * (labels - scored["fraud_probability"])),
        coefficients,
        atol=1e-6,
    )


def test_logistic_probability_is_null_for_single_class(spark, tmp_path):
    tables = books.edge_case_tables()
    input_dir = books.write(
        tmp_path,
        **tables
        | {"claims": [claim | {"fraud_label": 0} for claim in tables["claims"]]},
    )
    assert {
        row.fraud_probability
        for row in fraud.fraud_logistic_scores(spark, input_dir).collect()
    } == {None}


def test_fraud_models_rank_holdout_claims_and_are_saved(spark, medium_book, tmp_path):
    scored = to_sorted_pandas(
        fraud.fraud_model_run(spark, medium_book, output_dir=tmp_path), "claim_id"
    )
    test = scored[scored["is_test"]]
    train = scored[~scored["is_test"]]
    for label, claims in scored.groupby("fraud_label"):
        assert (test["fraud_label"] == label).sum() == math.ceil(len(claims) / 5)
    for model in ("logistic", "forest"):
        auc = brute_force.auc(test["fraud_label"], test[f"{model}_probability"])
        assert auc > 0.65 and scored[f"{model}_probability"].between(0, 1).all()
        assert output(
            spark, tmp_path, f"fraud_{model}_test_metrics"
        ).first().roc_auc == pytest.approx(auc)
        assert (
            output(spark, tmp_path, f"fraud_{model}_test_roc").count()
            == test[f"{model}_probability"].nunique()
        )
    num_legit, num_fraud = train["fraud_label"].value_counts().sort_index()
    assert sorted(output(spark, tmp_path, "fraud_class_counts").collect()) == [
        (0, num_legit, num_legit),
        (1, num_fraud, num_legit),
    ]
    assert output(spark, tmp_path, "fraud_feature_importance").count() == 15
    assert output(spark, tmp_path, "fraud_trees").count() == 300

    rescored = to_sorted_pandas(
        fraud.saved_forest_scores(spark, medium_book, model_dir=tmp_path)
    ).set_index("claim_id")
    np.testing.assert_allclose(
        rescored["fraud_probability"][scored["claim_id"]], scored["forest_probability"]
    )


def test_fraud_models_learn_rule_from_edge_cases_regardless_of_row_order(
    spark, tmp_path
):
    tables = books.edge_case_tables()
    claims = [
        row | {"fraud_label": int((row["claim_amount"] or 0) > 5000)}
        for row in tables["claims"]
    ]
    input_dir = books.write(tmp_path, **tables | {"claims": claims})
    scored = fraud.fraud_model_run(spark, input_dir, tree_count=10).toArrow()
    test = to_sorted_pandas(scored).query("is_test")
    for model in ("logistic", "forest"):
        assert brute_force.auc(test["fraud_label"], test[f"{model}_probability"]) > 0.97
    reordered_dir = books.write(
        tmp_path / "reordered", **tables | {"claims": claims[::-1]}
    )
    assert_same_rows(fraud.fraud_model_run(spark, reordered_dir, tree_count=10), scored)


def test_training_raises_with_too_few_fraud_claims(spark, empty_book):
    with pytest.raises(UnsuitableDataError, match="at least 6 rows"):
        fraud.fraud_model_run(spark, empty_book)


def test_forest_importance_ranks_predictive_feature_first(spark, tmp_path):
    tables = books.edge_case_tables()
    claims = [
        row | {"fraud_label": int(row["claim_report_delay_days"] == 7)}
        for row in tables["claims"]
    ]
    input_dir = books.write(tmp_path, **tables | {"claims": claims})
    ranked = to_sorted_pandas(
        fraud.fraud_forest_importance(spark, input_dir, tree_count=20),
        "importance_rank",
    )
    assert ranked["importance_rank"].tolist() == list(range(1, 16))
    assert ranked["feature"][0] == "claim_report_delay_days"
    assert (
        ranked["importance"].is_monotonic_decreasing
        and ranked["importance"].sum() <= 1 + 1e-9
    )


def make_synthetic_examples(spark, num_rows: int):
    df = spark.range(num_rows).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "double(id % 5) AS c"
    )
    label_expr = "int(a * b + c / 9 > sin(7 * id) / 2) AS label"
    return df.selectExpr(
        "*", f"id / {num_rows} AS draw", "array(a, b, c) AS features", label_expr
    )


@pytest.mark.parametrize(
    "table_entries",
    [shapley.MAX_TABLE_ENTRIES, 0],
    ids=["tables by split", "tables by leaf"],
)
def test_converted_forest_matches_mllib_scores_and_exact_shapley_values(
    spark, monkeypatch, table_entries
):
    monkeypatch.setattr(shapley, "MAX_TABLE_ENTRIES", table_entries)
    df = make_synthetic_examples(spark, 600)
    trained = TrainedForest.fit(df, 600, ["a", "b", "c"], ForestSettings(7, 8))
    scores_df = trained.model.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    trees_df = trained.to_table()
    forest = Forest.from_table(trees_df)
    expected = to_sorted_pandas(
        scores_df.select("id", vector_to_array("probability")[1]), "id"
    )
    np.testing.assert_allclose(
        to_sorted_pandas(forest.score(df, ["id"]), "id"), expected
    )
    assert to_sorted_pandas(trees_df, "tree_id")["tree_id"].tolist() == list(range(7))
    for input_df in (df.where("id < 3"), df.union(df).coalesce(1)):
        explanation = shapley.explain(input_df, forest, "id").where("id = 2").first()
        values = dict(zip(forest.features, explanation["values"], strict=True))
        exact = brute_force.shapley_values(trees_df.toArrow().to_pylist(), values)
        assert explanation.contributions == pytest.approx(
            list(exact.values()), abs=1e-12
        )


def test_shapley_values_stay_exact_when_equivalent_rows_are_deduplicated(
    spark, monkeypatch
):
    trained = TrainedForest.fit(
        make_synthetic_examples(spark, 600), 600, ["a", "b", "c"], ForestSettings(4, 8)
    )
    trees_df = trained.to_table()
    forest = Forest.from_table(trees_df)
    values = np.random.default_rng(0).uniform(-1, (1, 1, 5), (30_000, 3))
    first_tree = forest.trees[0]
    values[0, first_tree.feature[0]], values[1, 0], values[2, 1] = (
        first_tree.threshold[0],
        np.nan,
        np.inf,
    )
    original_decisions = shapley._Leaves.decisions
    evaluation_counts = []

    def spy_decisions(leaves, columns):
        evaluation_counts.append(len(leaves.value) * columns.shape[1])
        return original_decisions(leaves, columns)

    def compute_contributions() -> np.ndarray:
        batches = [
            pa.record_batch({"values": to_arrays(chunk)})
            for chunk in np.split(values, 30)
        ]
        result_batches = shapley._explain_batches(
            forest.broadcast(spark), iter(batches)
        )
        return np.concatenate(
            [to_matrix(batch["contributions"]) for batch in result_batches]
        )

    monkeypatch.setattr(shapley, "MAX_TABLE_ENTRIES", 60_000)
    monkeypatch.setattr(shapley._Leaves, "decisions", spy_decisions)
    actual = compute_contributions()
    assert (
        0
        < sum(evaluation_counts)
        < len(values) * sum((tree.left < 0).sum() for tree in forest.trees) / 5
    )
    exact = brute_force.shapley_values(
        trees_df.toArrow().to_pylist(),
        dict(zip(forest.features, values[0], strict=True)),
    )
    assert actual[0] == pytest.approx(list(exact.values()), abs=1e-12)
    for setting, value in (
        ("BRANCH_KINDS", (500, 40)),
        ("BRANCH_KINDS", (2,)),
        ("MIN_POOLED_ROWS", math.inf),
    ):
        monkeypatch.setattr(shapley, setting, value)
        np.testing.assert_allclose(compute_contributions(), actual, rtol=0, atol=1e-12)


def test_trained_forest_explanations_cover_all_test_claims(
    spark, small_book, tmp_path, caplog
):
    caplog.set_level("INFO", "ratewright")
    actual = to_sorted_pandas(
        fraud.trained_forest_explanations(
            spark, small_book, output_dir=tmp_path, tree_count=20
        )
    )
    logged_paths = dict(
        record.args for record in caplog.records if record.msg.startswith("Wrote")
    )
    test = to_sorted_pandas(
        fraud.fraud_model_run(spark, small_book, tree_count=20).where("is_test"),
        "claim_id",
    )
    by_claim = actual.groupby("claim_id")
    num_features = actual["feature"].nunique()
    assert (
        list(by_claim.groups) == test["claim_id"].tolist()
        and len(actual) == len(test) * num_features
    )
    totals = by_claim["contribution"].sum() + actual["base_value"][0]
    np.testing.assert_allclose(totals, test["forest_probability"], atol=1e-9)
    passthrough_columns = ["forest_probability", "fraud_label"]
    np.testing.assert_array_equal(
        by_claim[passthrough_columns].first(), test[passthrough_columns]
    )
    row_counts = {
        name: spark.read.parquet(path).count() for name, path in logged_paths.items()
    }
    assert row_counts == {
        "fraud_trees": 20,
        "fraud_contributions": len(actual),
        "fraud_contribution_ranking": num_features,
        "explained_claim": num_features,
        "fraud_dependence": 5 * len(test),
    }


def test_forest_exceeding_broadcast_limit_is_rejected(spark, odd_book, monkeypatch):
    monkeypatch.setattr(forests, "MAX_NODES", 10)
    with pytest.raises(UnsuitableDataError, match="has 15"):
        fraud.read_forest(spark, odd_book)


def test_forest_scoring_error_names_missing_feature(spark, odd_book):
    with pytest.raises(MissingColumnError, match="claim_amount"):
        fraud.read_forest(spark, odd_book).score(spark.range(1), ["id"])


def test_single_leaf_trees_produce_constant_score(spark, tmp_path):
    input_dir = books.write(
        tmp_path, **books.edge_case_tables() | {"fraud_trees": books.TREES[2:]}
    )
    assert {
        row.fraud_probability
        for row in fraud.saved_forest_scores(spark, input_dir).collect()
    } == {0.45}
    assert fraud.fraud_explanation_run(spark, input_dir).isEmpty()


def test_score_at_threshold_is_flagged_despite_rounding_error(spark, tmp_path):
    leaf_probs = [0.6, 0.7, 0.2]
    assert (leaf_probs[0] + leaf_probs[1] + leaf_probs[2]) / 3 < 0.5
    trees = [
        books.TREES[2] | {"tree_id": tree_id, "fraud_share": [prob]}
        for tree_id, prob in enumerate(leaf_probs)
    ]
    input_dir = books.write(
        tmp_path, **books.edge_case_tables() | {"fraud_trees": trees}
    )
    assert {
        row[1:] for row in fraud.saved_forest_scores(spark, input_dir).collect()
    } == {(0.5, True)}


def test_contributions_match_exact_shapley_values_across_all_outputs(
    spark, book, tmp_path
):
    shap_df = fraud.fraud_explanation_run(spark, book, output_dir=tmp_path)
    actual = to_sorted_pandas(shap_df, "claim_id")
    trees = books.read(book, "fraud_trees").to_pylist()
    scores = to_sorted_pandas(run_sql(book, fraud_sql.SAVED_FOREST_SCORES), "claim_id")
    baseline = np.mean(
        [brute_force.tree_expected_value(tree, {}, ()) for tree in trees]
    )
    assert set(actual["feature"]) == {
        name for tree in trees for name in tree["feature"]
    } - {""}
    np.testing.assert_allclose(actual["base_value"], baseline)
    np.testing.assert_allclose(
        actual.groupby("claim_id")["contribution"].sum() + baseline,
        scores["fraud_probability"],
    )
    for claim_id in scores["claim_id"][:: len(scores) // 2]:
        claim = actual[actual["claim_id"] == claim_id].set_index("feature")
        exact = brute_force.shapley_values(trees, claim["feature_value"].to_dict())
        assert claim["contribution"].to_dict() == pytest.approx(exact, abs=1e-12)

    ranking = fraud.shapley_global_importance(spark, book).toArrow()
    importances = (
        actual["contribution"]
        .abs()
        .groupby(actual["feature"])
        .mean()
        .sort_values(ascending=False)
    )
    assert (
        to_sorted_pandas(ranking, "importance_rank")["feature"].tolist()
        == importances.index.tolist()
    )
    np.testing.assert_allclose(
        to_sorted_pandas(ranking, "importance_rank")["mean_abs_contribution"],
        importances,
    )
    assert_same_rows(output(spark, tmp_path, "fraud_contribution_ranking"), ranking)

    plotted_features = [
        *KEY_FEATURES,
        next(name for name in importances.index if name not in KEY_FEATURES),
    ]
    dependence_df = fraud.shapley_dependence(spark, book)
    assert dict(dependence_df.groupBy("feature").count().collect()) == dict.fromkeys(
        plotted_features, len(scores)
    )
    used_features_df = dependence_df.where(
        dependence_df.feature.isin(importances.index.tolist())
    )
    assert_same_rows(
        used_features_df,
        shap_df.where(shap_df.feature.isin(plotted_features)).drop("base_value"),
    )

    single_claim = fraud.shapley_single_claim(spark, book).toArrow()
    claim_id = single_claim["claim_id"][0].as_py()
    assert_same_rows(single_claim, shap_df.where(shap_df.claim_id == claim_id))
    assert_same_rows(
        fraud.shapley_single_claim(spark, book, claim_id=claim_id), single_claim
    )
