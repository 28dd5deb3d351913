"""Jobs that prepare raw feeds for modelling: cleaning, surrogate keys, encoding, train/test splits and sampling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.rules import AS_OF
from ratewright.insurance import modeling, pricing
from ratewright.insurance.designs import CATEGORICAL_COLUMNS
from ratewright.operators.cleaning import deduplicate_and_impute
from ratewright.operators.encoding import FeatureLayout
from ratewright.operators.joins import join_parents
from ratewright.operators.ordering import with_surrogate_key
from ratewright.operators.sampling import SEED, TEST_SHARE, sample_rows, with_holdout
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources
from ratewright.sources.scratch import materialize, small_table

SAMPLE_SIZE = 500

BROKER_CATEGORIES = ("region", "vehicle_type", "coverage_type")
SCORING_NUMBERS = ("age", "annual_mileage", "vehicle_power")


def modeling_dataset(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the batch models' training table from raw policies and claims, and write a one-hot encoded copy."""
    sources = Sources(spark, source_dir)
    dataset = modeling.build_dataset(
        sources.read("policies"), sources.read("claims"), as_of
    )
    Outputs(spark, output_dir).write(
        "encoded_policies", dataset.layout().one_hot(dataset.rows)
    )
    return dataset.rows


def broker_modeling_dataset(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the modelling table from a broker feed, parsing string dates and deriving a rule-based fraud label."""
    sources = Sources(spark, source_dir)
    dataset = modeling.build_dataset(
        sources.read("broker_policies"), sources.read("broker_claims"), as_of
    )
    output_df = Outputs(spark, output_dir).write(
        "broker_modeling_dataset", dataset.rows
    )
    agg_columns = ["number_of_claims", "total_claim_amount", "claim_amount"]
    return output_df.select(
        dataset.key,
        dataset.premium,
        "vehicle_age",
        *agg_columns,
        *modeling.CLAIM_FEATURES,
        "fraud_label",
    )


def broker_policy_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate broker policies and impute missing values with each column's median or mode."""
    return deduplicate_and_impute(Sources(spark, source_dir).read("broker_policies"))


def broker_one_hot(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode a broker feed's categorical columns, dropping each first level, and save the indicator names."""
    policies = Sources(spark, source_dir).read("broker_policies")
    layout = FeatureLayout.fit(policies, (), BROKER_CATEGORIES)
    names_df = small_table(
        spark, enumerate(layout.indicator_names), "position int, indicator string"
    )
    Outputs(spark, output_dir).write("broker_indicators", names_df)
    indicators = layout.indicators(policies).alias("indicators")
    return policies.select(
        "policy_number", "age", "annual_mileage", "premium", indicators
    )


def scoring_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align broker policies to the insurer's feature layout, so that the same model can score them."""
    sources = Sources(spark, source_dir)
    insurer_policies = join_parents(sources.policies, sources.customers, "customer_id")
    layout = FeatureLayout.fit(insurer_policies, SCORING_NUMBERS, CATEGORICAL_COLUMNS)
    broker_policies = sources.read("broker_policies")
    return broker_policies.select(
        "policy_number", layout.features(broker_policies).alias("features")
    )


def surrogate_policy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign deterministic, consecutive integer surrogate keys to broker policies."""
    return with_surrogate_key(
        Sources(spark, source_dir).read("broker_policies"), "policy_id"
    )


def unkeyed_claim_assignment(
    spark: SparkSession, source_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign broker claims with no policy key to random policies, so that their cost is still counted."""
    sources = Sources(spark, source_dir)
    claims = sources.read("broker_claims").select(
        "claim_id", "policy_no", "claim_amount"
    )
    return modeling.assign_unkeyed_claims(
        claims, sources.read("broker_policies"), "assigned_policy_number", seed
    )


def policy_holdout_split(
    spark: SparkSession,
    source_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the policies."""
    return with_holdout(
        Sources(spark, source_dir).policies.select("policy_id"),
        "policy_id",
        test_share,
        seed,
    )


def claim_stratified_split(
    spark: SparkSession,
    source_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Create a random train/test split of the labelled claims, stratified by fraud label."""
    claims = Sources(spark, source_dir).claims.select("claim_id", "fraud_label")
    labelled_df = materialize(claims.filter("fraud_label IS NOT NULL").distinct())
    return with_holdout(
        labelled_df, "claim_id", test_share, seed, stratify="fraud_label"
    )


def portfolio_sample(
    spark: SparkSession, source_dir: str, *, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of scored policies, for scatter plots of premium, expected and actual loss."""
    loss_column = "total_claim_amount_per_policy"
    points = pricing.with_pure_premium(
        Sources(spark, source_dir).book_with("book_policy_id", loss_column)
    ).selectExpr(
        "book_policy_id",
        "annual_premium AS premium",
        "pure_premium AS expected_loss",
        f"{loss_column} AS total_claim_amount",
    )
    return sample_rows(points, "book_policy_id", size, seed)
