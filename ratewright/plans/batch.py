"""The modelling batch: from raw policies and claims to three saved models and a fully scored book."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from ratewright.functions.aggregates import prediction_errors
from ratewright.functions.columns import clip
from ratewright.functions.rules import AS_OF
from ratewright.insurance import modeling, pricing
from ratewright.insurance.batch_models import (
    MODEL_TABLES,
    BatchModels,
    save_preparation,
)
from ratewright.insurance.claim_models import MIN_AMOUNT
from ratewright.insurance.fraud import to_training_examples
from ratewright.models import shapley
from ratewright.models.forest import Forest
from ratewright.models.forest_training import (
    MAX_TRAINING_ROWS,
    TREE_COUNT,
    TREE_DEPTH,
    ForestSettings,
    TrainedForest,
)
from ratewright.models.linear import LinearModel
from ratewright.models.newton import GAMMA, POISSON
from ratewright.operators.classification import classification_metrics
from ratewright.operators.encoding import FeatureLayout
from ratewright.operators.joins import union_all
from ratewright.operators.oversampling import oversample
from ratewright.operators.sampling import (
    SEED,
    TEST_SHARE,
    is_test_row,
    sample_rows,
    with_holdout,
)
from ratewright.session import run_concurrently, get_task_slots
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources
from ratewright.sources.scratch import materialize

log = logging.getLogger(__name__)

# The severity model is trained only if more than this many policies have a positive claim amount.
TOO_FEW_COSTS = 10

EXPLAINED_POLICIES = 500

HOLDOUTS = ("frequency_test", "severity_test", "fraud_test")

# Input columns included alongside the scores of a new portfolio.
SHOWN_INPUTS = (
    "vehicle_type",
    "coverage_type",
    "vehicle_age",
    "annual_mileage",
    "annual_premium",
    "claim_amount",
)


def risk_models_batch(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    export_dir: str | None = None,
    tree_count: int = TREE_COUNT,
    tree_depth: int = TREE_DEPTH,
    max_training_rows: int = MAX_TRAINING_ROWS,
    exclude: Sequence[str] = (),
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Train frequency, severity and fraud models on raw policies and claims, then price and score every policy.

    Models are saved to `model_dir`, which defaults to the output directory. The engineered features are
    derived from claims; list them in `exclude` to avoid target leakage when scoring before any claim is known.
    The forest trains on at most roughly `max_training_rows` class-balanced rows; the regressions have no cap.
    """
    outputs = Outputs(spark, output_dir)
    settings = ForestSettings(tree_count, tree_depth, max_training_rows, seed)
    model_store = Outputs(spark, model_dir) if model_dir else outputs
    df, key, models = _train(
        Sources(spark, source_dir), model_store, settings, exclude, as_of
    )
    scored_df = outputs.write("scored_policies", models.score(df))
    reports = {"regression_test_metrics": lambda: _regression_metrics(scored_df)}
    if models.fraud is not None:
        test_df = scored_df.filter("fraud_test")
        reports["fraud_test_metrics"] = lambda: classification_metrics(
            test_df, "fraud_label", "fraud_probability"
        )
        reports["policy_contributions"] = lambda: _explain_sample(
            scored_df, models.fraud, key, seed
        )
    outputs.write_all(reports)
    outputs.export(
        "modeling_dataset",
        models.frequency.layout.one_hot(scored_df.drop(*HOLDOUTS)),
        export_dir,
    )
    return scored_df.select(
        key, *modeling.TARGETS, *HOLDOUTS, *pricing.PRICE_COLUMNS, "fraud_probability"
    )


def new_book_scoring(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    export_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Price and score a broker's portfolio with the batch models saved in `model_dir`, without refitting on it.

    If `model_dir` is omitted, models are first trained on the insurer's portfolio and saved to the output directory.
    The scores are also exported as CSV, directly to the new directory `export_dir` if given.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    if model_dir is None:
        _train(sources, outputs, ForestSettings(), (), as_of)
    models = BatchModels.load(
        outputs if model_dir is None else Outputs(spark, model_dir)
    )
    policies_df = sources.read("broker_policies")
    claims_df = sources.read("broker_claims")
    dataset = modeling.apply_preparation(
        models.preparation, policies_df, claims_df, as_of
    )
    for name in models.lacking_columns(dataset.rows):
        log.warning("The new book has no column %s, which therefore counts as 0.", name)
    scored_df = models.score(dataset.rows)
    input_cols = [
        dataset.key,
        *[name for name in SHOWN_INPUTS if name in scored_df.columns],
        *modeling.CLAIM_FEATURES,
    ]
    output_df = outputs.write(
        "new_book_scores",
        scored_df.select(*input_cols, *pricing.PRICE_COLUMNS, "fraud_probability"),
    )
    outputs.export("new_book_export", output_df, export_dir)
    return output_df


def _train(
    sources: Sources,
    model_store: Outputs,
    settings: ForestSettings,
    exclude: Sequence[str],
    as_of: date,
) -> tuple[DataFrame, str, BatchModels]:
    """Train and save the models. Return the prepared data with holdout flags, its key column name, and the models."""
    dataset = modeling.build_dataset(
        sources.read("policies"), sources.read("claims"), as_of
    )
    layout = dataset.layout(exclude)
    has_severity, has_fraud = dataset.rows.selectExpr(
        f"count_if(claim_amount > 0) > {TOO_FEW_COSTS}",
        "(min(int(fraud_label)) < max(int(fraud_label))) IS TRUE",
    ).collect()[0]
    df = materialize(
        _with_holdouts(dataset, layout, has_severity, has_fraud, settings.seed)
    )
    training_tasks = {"frequency": lambda: _train_frequency(df, layout, model_store)}
    if has_severity:
        training_tasks["severity"] = lambda: _train_severity(df, layout, model_store)
    if has_fraud:
        training_tasks["fraud"] = lambda: _train_forest(
            df, layout, model_store, settings
        )
    models = run_concurrently(sources.spark, training_tasks)
    save_preparation(model_store, dataset.preparation, models)
    return df.drop("_row"), dataset.key, BatchModels(dataset.preparation, **models)


def _with_holdouts(
    dataset: modeling.ModelingDataset,
    layout: FeatureLayout,
    has_severity: bool,
    has_fraud: bool,
    seed: int,
) -> DataFrame:
    """Flag each model's test rows. The `_row` hash identifies rows even if the source key is a string or not unique."""
    df = dataset.rows.fillna(0, list(layout.numeric))
    hash_cols = [
        dataset.key,
        *layout.levels,
        *[name for name in layout.numeric if name not in modeling.CLAIM_FEATURES],
    ]
    df = df.withColumn("_row", xxhash64(*hash_cols))
    is_test = is_test_row(dataset.key, TEST_SHARE, seed)
    df = df.withColumns(
        {
            "frequency_test": is_test,
            "severity_test": is_test & expr("claim_amount > 0") & lit(has_severity),
        }
    )
    if not has_fraud:
        return df.withColumn("fraud_test", lit(False))
    return with_holdout(
        df, dataset.key, TEST_SHARE, seed, stratify="fraud_label", name="fraud_test"
    )


def _train_frequency(
    df: DataFrame, layout: FeatureLayout, model_store: Outputs
) -> LinearModel:
    model = LinearModel.fit(
        df.filter("NOT frequency_test"), POISSON, layout, "number_of_claims"
    )
    model_store.write(MODEL_TABLES["frequency"], model.to_table(df.sparkSession))
    return model


def _train_severity(
    df: DataFrame, layout: FeatureLayout, model_store: Outputs
) -> LinearModel:
    train_df = df.filter("claim_amount > 0 AND NOT severity_test")
    model = LinearModel.fit(train_df, GAMMA, layout, clip("claim_amount", MIN_AMOUNT))
    model_store.write(MODEL_TABLES["severity"], model.to_table(df.sparkSession))
    return model


def _train_forest(
    df: DataFrame, layout: FeatureLayout, model_store: Outputs, settings: ForestSettings
) -> Forest:
    train_df = to_training_examples(df.filter("NOT fraud_test"), layout, "_row")
    oversampled = oversample(
        train_df, seed=settings.seed, max_rows=settings.max_training_rows
    )
    forest = TrainedForest.fit(
        oversampled.balanced(), oversampled.balanced_size, layout.names, settings
    )
    return Forest.from_table(
        model_store.write(MODEL_TABLES["fraud"], forest.to_table())
    )


def _regression_metrics(scored_df: DataFrame) -> DataFrame:
    targets = {"frequency": "number_of_claims", "severity": "claim_amount"}
    return union_all(
        *[
            scored_df.filter(f"{model_name}_test").agg(
                lit(model_name).alias("model"),
                *prediction_errors(target, f"expected_claim_{model_name}"),
            )
            for model_name, target in targets.items()
        ]
    )


def _explain_sample(
    scored_df: DataFrame, forest: Forest, key: str, seed: int
) -> DataFrame:
    num_partitions = min(
        get_task_slots(scored_df.sparkSession), EXPLAINED_POLICIES // 50
    )
    sample_df = sample_rows(scored_df, key, EXPLAINED_POLICIES, seed).repartition(
        num_partitions
    )
    return shapley.explode_contributions(
        shapley.explain(sample_df, forest, key), forest
    )
