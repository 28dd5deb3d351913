"""Jobs that train fraud models on class-balanced claims, and score and explain claims with a saved forest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratewright.functions.rules import ALERT_PROBABILITY
from ratewright.insurance import designs, fraud, masters
from ratewright.models import shapley
from ratewright.models.forest import Forest
from ratewright.models.forest_training import (
    MAX_TRAINING_ROWS,
    TREE_COUNT,
    TREE_DEPTH,
    ForestSettings,
    TrainedForest,
)
from ratewright.operators.classification import (
    approximate_auc_by_group,
    classification_metrics,
    roc_curve,
)
from ratewright.operators.neighbours import nearest_neighbours
from ratewright.operators.oversampling import NEIGHBOURS, Oversampling, oversample
from ratewright.operators.sampling import SEED, TEST_SHARE, sample_rows, with_holdout
from ratewright.session import run_concurrently
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources
from ratewright.sources.scratch import materialize


def fraud_design(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the labelled fraud training table, with calendar, cost and reporting features."""
    return _read_fraud_design(spark, source_dir).encoded()


def fraud_nearest_neighbours(
    spark: SparkSession, source_dir: str, *, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Find each fraudulent claim's nearest neighbours among the other fraudulent claims."""
    design = _read_fraud_design(spark, source_dir)
    fraud_df = fraud.to_training_examples(
        design.rows.filter("fraud_label = 1"), design.layout
    ).drop("label")
    return nearest_neighbours(fraud_df, neighbours).toDF(
        "claim_id", "neighbour_rank", "neighbour_claim_id", "distance"
    )


def fraud_oversampling(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Balance the fraud classes with SMOTE, write the balanced dataset, and return the synthetic claims."""
    design = _read_fraud_design(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    result = oversample(
        fraud.to_training_examples(design.rows, design.layout), seed=seed
    )
    tables = outputs.write_all(
        {"balanced_claims": result.balanced, "fraud_class_counts": result.class_counts}
    )
    synthetic_df = (
        tables["balanced_claims"]
        .filter("is_synthetic")
        .select(result.synthetic.columns)
    )
    return synthetic_df.toDF(
        "base_claim_id", "neighbour_claim_id", "gap", "features", "fraud_label"
    )


def fraud_logistic_scores(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the class-weighted logistic baseline, and score all labelled claims with it."""
    design = _read_fraud_design(spark, source_dir)
    model = fraud.fit_logistic(design.rows, design.layout, "fraud_label")
    if model is not None:
        Outputs(spark, output_dir).write("fraud_baseline_model", model.to_table(spark))
    probability = lit(None).cast("double") if model is None else model.predict()
    return design.rows.select(
        "claim_id", "fraud_label", probability.alias("fraud_probability")
    )


def fraud_forest_importance(
    spark: SparkSession,
    source_dir: str,
    *,
    tree_count: int = TREE_COUNT,
    tree_depth: int = TREE_DEPTH,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Train the fraud forest on up to `max_training_rows` balanced claims, and rank its 15 most important features."""
    design = _read_fraud_design(spark, source_dir)
    settings = ForestSettings(tree_count, tree_depth, max_training_rows, seed)
    training = oversample(
        fraud.to_training_examples(design.rows, design.layout),
        seed=seed,
        max_rows=max_training_rows,
    )
    return TrainedForest.fit(
        training.balanced(), training.balanced_size, design.layout.names, settings
    ).importances()


def fraud_model_run(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    tree_count: int = TREE_COUNT,
    tree_depth: int = TREE_DEPTH,
    max_training_rows: int = MAX_TRAINING_ROWS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train, evaluate and save logistic and random forest fraud models, and score every labelled claim with both.

    Only the training split is oversampled, so test claims cannot leak into synthetic rows. The balanced
    dataset is capped at roughly `max_training_rows`, randomly sampled from both classes.
    """
    design = _read_fraud_design(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    settings = ForestSettings(tree_count, tree_depth, max_training_rows, seed)
    claims, training = _split_and_balance(design, test_share, settings)
    balanced_df = materialize(training.balanced())
    logistic, forest = run_concurrently(
        spark,
        {
            "logistic": lambda: fraud.fit_logistic(
                balanced_df, design.layout, "label", "features"
            ),
            "forest": lambda: TrainedForest.fit(
                balanced_df, training.balanced_size, design.layout.names, settings
            ),
        },
    ).values()
    tables = outputs.write_all(
        {
            "fraud_trees": forest.to_table,
            "fraud_logistic_model": lambda: logistic.to_table(spark),
            "fraud_feature_importance": forest.importances,
            "fraud_class_counts": training.class_counts,
        }
    )
    scores = Forest.from_table(tables["fraud_trees"]).score(
        claims.withColumn("logistic_probability", logistic.predict()),
        keep=["claim_id", "fraud_label", "is_test", "logistic_probability"],
        name="forest_probability",
    )
    scores = outputs.write("fraud_scores", scores)
    test_df = scores.filter("is_test")
    outputs.write_all(
        {
            f"fraud_{model}_test_{name}": partial(
                evaluate, test_df, "fraud_label", f"{model}_probability"
            )
            for model in ("logistic", "forest")
            for name, evaluate in (
                ("metrics", classification_metrics),
                ("roc", roc_curve),
            )
        }
    )
    return scores


def trained_forest_explanations(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    tree_count: int = TREE_COUNT,
    tree_depth: int = TREE_DEPTH,
    max_training_rows: int = MAX_TRAINING_ROWS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train and save the same forest as `fraud_model_run`, and compute Shapley values for every test claim.

    Also write the feature ranking, the explanation of one random claim, and the data for five dependence plots.
    """
    design = _read_fraud_design(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    settings = ForestSettings(tree_count, tree_depth, max_training_rows, seed)
    claims, training = _split_and_balance(design, test_share, settings)
    trained_forest = TrainedForest.fit(
        training.balanced(), training.balanced_size, design.layout.names, settings
    )
    forest = Forest.from_table(
        outputs.write("fraud_trees", trained_forest.to_table())
    ).including(design.layout.names)
    test_df = shapley.repartition_for_explain(claims.filter("is_test"), "claim_id")
    scores = forest.score(test_df, test_df.columns, "forest_probability")
    keep_columns = ["forest_probability", "fraud_label"]
    shap_df = materialize(shapley.explain(scores, forest, "claim_id", keep_columns))
    return outputs.write_all(
        {
            "fraud_contributions": lambda: shapley.explode_contributions(
                shap_df, forest, keep_columns
            ),
            "fraud_contribution_ranking": lambda: shapley.global_importance(
                shap_df, forest
            ),
            "explained_claim": lambda: shapley.explode_contributions(
                sample_rows(shap_df, "claim_id", 1, seed), forest, keep_columns
            ),
            "fraud_dependence": lambda: _dependence_table(shap_df, forest),
        }
    )["fraud_contributions"]


def saved_forest_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all claims, labelled or not, with the forest saved in `model_dir` (defaults to `source_dir`)."""
    scores = read_forest(spark, model_dir or source_dir).score(
        _read_claim_features(spark, source_dir), ["claim_id"]
    )
    flagged_df = scores.withColumn(
        "flagged", col("fraud_probability") >= ALERT_PROBABILITY
    )
    return Outputs(spark, output_dir).write("claim_fraud_scores", flagged_df)


def fraud_explanation_run(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute and write the saved forest's per-claim Shapley values and global feature importance."""
    forest = read_forest(spark, model_dir or source_dir)
    shap_df = materialize(
        shapley.explain(_read_claim_features(spark, source_dir), forest, "claim_id")
    )
    return Outputs(spark, output_dir).write_all(
        {
            "fraud_contributions": lambda: shapley.explode_contributions(
                shap_df, forest
            ),
            "fraud_contribution_ranking": lambda: shapley.global_importance(
                shap_df, forest
            ),
        }
    )["fraud_contributions"]


def shapley_global_importance(
    spark: SparkSession, source_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank the saved forest's features by mean absolute Shapley value over all claims."""
    forest = read_forest(spark, model_dir or source_dir)
    return shapley.global_importance(
        shapley.explain(_read_claim_features(spark, source_dir), forest, "claim_id"),
        forest,
    )


def shapley_single_claim(
    spark: SparkSession,
    source_dir: str,
    *,
    model_dir: str | None = None,
    claim_id: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute per-feature Shapley values for the given claim, or for a random claim if `claim_id` is None."""
    forest = read_forest(spark, model_dir or source_dir)
    claims = _read_claim_features(spark, source_dir)
    claim = (
        sample_rows(claims, "claim_id", 1, seed)
        if claim_id is None
        else claims.filter(claims.claim_id == claim_id)
    )
    return shapley.explode_contributions(
        shapley.explain(claim, forest, "claim_id"), forest
    )


def shapley_dependence(
    spark: SparkSession, source_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return dependence plot data for five key features: each claim's feature value and Shapley value."""
    forest = read_forest(spark, model_dir or source_dir).including(fraud.KEY_FEATURES)
    return _dependence_table(
        materialize(
            shapley.explain(_read_claim_features(spark, source_dir), forest, "claim_id")
        ),
        forest,
    )


def fraud_score_metrics(
    spark: SparkSession, source_dir: str, *, threshold: float = ALERT_PROBABILITY
) -> DataFrame:
    """Evaluate a portfolio's fraud scores: confusion matrix, accuracy, precision, recall, F1 and exact AUC."""
    portfolio = Sources(spark, source_dir).book_with("fraud_label", "fraud_probability")
    return classification_metrics(
        portfolio, "fraud_label", "fraud_probability", threshold
    )


def fraud_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the full ROC curve of a portfolio's fraud scores, for choosing an investigation threshold."""
    portfolio = Sources(spark, source_dir).book_with("fraud_label", "fraud_probability")
    return roc_curve(portfolio, "fraud_label", "fraud_probability")


def approx_fraud_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the AUC of the policy fraud scores per region, to within 0.005 of the exact value."""
    portfolio = Sources(spark, source_dir).book_with(
        "fraud_label", "fraud_probability", "region"
    )
    auc_by_region = approximate_auc_by_group(
        portfolio, "fraud_label", "fraud_probability", "region"
    )
    return auc_by_region.toDF(
        "region", "fraud_policies", "honest_policies", "auc_estimate"
    )


def read_forest(spark: SparkSession, folder: str) -> Forest:
    return Forest.from_table(Sources(spark, folder).read("fraud_trees"))


def _split_and_balance(
    design: designs.Design, test_share: float, settings: ForestSettings
) -> tuple[DataFrame, Oversampling]:
    claims = with_holdout(
        design.rows, "claim_id", test_share, settings.seed, stratify="fraud_label"
    )
    examples = fraud.to_training_examples(claims.filter("NOT is_test"), design.layout)
    return claims, oversample(
        examples, seed=settings.seed, max_rows=settings.max_training_rows
    )


def _dependence_table(shap_df: DataFrame, forest: Forest) -> DataFrame:
    ranking = sorted(
        shapley.global_importance(shap_df, forest).collect(),
        key=lambda row: row.importance_rank,
    )
    plot_features = fraud.select_dependence_features([row.feature for row in ranking])
    return (
        shapley.explode_contributions(shap_df, forest)
        .filter(col("feature").isin(plot_features))
        .drop("base_value")
    )


def _read_claim_master(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = Sources(spark, source_dir)
    return masters.build_claim_master(
        sources.claims, sources.policies, sources.customers, each_once=True
    )


def _read_fraud_design(spark: SparkSession, source_dir: str) -> designs.Design:
    return designs.build_fraud_design(_read_claim_master(spark, source_dir))


def _read_claim_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return designs.build_fraud_features(
        _read_claim_master(spark, source_dir), "claim_id"
    )
