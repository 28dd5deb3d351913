"""Portfolio pricing and business impact jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import UnsuitableDataError
from ratewright.insurance import claim_models, dashboard, designs, masters, pricing
from ratewright.models.linear import LinearModel
from ratewright.plans.claim_models import read_severity_design
from ratewright.session import run_concurrently
from ratewright.sources import aliases, storage
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources, read_dataset
from ratewright.sources.scratch import materialize

# Policy master columns used by the two models and the business case. Their aliases are matched too.
_BUSINESS_CASE_INPUTS = (
    "policy_id",
    "annual_premium",
    "exposure_years",
    "total_claims_per_policy",
    "total_claim_amount_per_policy",
    "fraud_signal",
    "reported_claim_amount",
    "expected_claim_severity",
    *designs.FREQUENCY_INPUTS,
    *designs.SEVERITY_INPUTS,
    *designs.CATEGORICAL_COLUMNS,
)


def pricing_run(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    allow_unconverged: bool = False,
) -> DataFrame:
    """Price each policy with the frequency and severity models and assign it to one of four risk segments.

    The models are fitted on the full book unless `model_dir` points to the output directory of their training runs.
    A model that has not converged raises `UnsuitableDataError` unless `allow_unconverged` is set.
    """
    outputs = Outputs(spark, output_dir)
    priced_df = outputs.write(
        "priced_policies",
        _build_priced_master(Sources(spark, source_dir), model_dir, allow_unconverged),
    )
    outputs.write_all(
        {
            "price_histograms": lambda: pricing.price_histograms(priced_df),
            "pure_premium_by_group": lambda: pricing.pure_premium_by_group(
                priced_df, dashboard.DIMENSIONS
            ),
            **_price_reports(priced_df),
        }
    )
    return priced_df.select("policy_id", *pricing.PRICE_COLUMNS, "risk_segment")


def business_impact_report(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    fraud_model_cost: float = pricing.FRAUD_MODEL_COST,
    price_rise: float = pricing.PRICE_INCREASE_FACTOR,
) -> DataFrame:
    """Report a scored book's expected profit, fraud model ROI and the impact of repricing high-risk policies."""
    book_df = _read_segmented_book(spark, source_dir)
    return Outputs(spark, output_dir).write_all(
        {
            "book_with_profit": lambda: book_df,
            "business_case": lambda: pricing.business_case(
                book_df, fraud_model_cost, price_rise
            ),
            **_price_reports(book_df),
        }
    )["business_case"]


def own_book_business_case(
    spark: SparkSession,
    source_dir: str,
    *,
    model_dir: str | None = None,
    allow_unconverged: bool = False,
    fraud_model_cost: float = pricing.FRAUD_MODEL_COST,
    price_rise: float = pricing.PRICE_INCREASE_FACTOR,
) -> DataFrame:
    """Price the insurer's own policies and return the business case, using confirmed fraud as a proxy for alerts."""
    priced_df = _build_priced_master(
        Sources(spark, source_dir), model_dir, allow_unconverged, _BUSINESS_CASE_INPUTS
    )
    return pricing.business_case(priced_df, fraud_model_cost, price_rise)


def policy_risk_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the pure premium, expected loss ratio, profit and risk quartile of each scored policy."""
    book_df = aliases.standardize_columns(
        _read_segmented_book(spark, source_dir), "book_policy_id"
    )
    return book_df.select(
        "book_policy_id",
        "pure_premium",
        "expected_loss_ratio",
        "profit",
        "risk_segment",
    )


def approx_risk_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket a very large book into four risk segments by approximate quartiles of pure premium."""
    priced_df = aliases.standardize_columns(
        _read_priced_book(spark, source_dir), "book_policy_id"
    )
    segmented_df = pricing.with_risk_segments(
        priced_df, pricing.approximate_segment_edges(priced_df)
    )
    return segmented_df.select("book_policy_id", "pure_premium", "risk_segment")


def segment_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the four risk segments by premium, expected loss, profit and loss ratio."""
    return pricing.segment_profitability(_read_segmented_book(spark, source_dir))


def pure_premium_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank regions and vehicle types by mean pure premium."""
    book_df = aliases.standardize_columns(
        _read_priced_book(spark, source_dir), "region"
    )
    return pricing.pure_premium_by_group(dashboard.with_vehicle_type(book_df))


def pricing_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute histograms of premium, pure premium and expected loss ratio."""
    return pricing.price_histograms(_read_priced_book(spark, source_dir))


def pricing_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each policy's expected loss with its actual loss."""
    return pricing.validate_prices(_read_priced_book(spark, source_dir))


def fraud_savings_by_signal(
    spark: SparkSession,
    source_dir: str,
    *,
    fraud_model_cost: float = pricing.FRAUD_MODEL_COST,
) -> DataFrame:
    """Estimate the savings and ROI of fraud screening for each fraud signal."""
    signals = {
        "probability": "fraud_probability",
        "prediction": "fraud_probability",
        "observed": "fraud_label",
    }
    return pricing.fraud_savings(
        Sources(spark, source_dir).book_with(*signals.values()),
        signals,
        fraud_model_cost,
    )


def premium_adjustment_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute profit and loss ratio for each uniform premium adjustment from -20% to +20%."""
    return pricing.compute_premium_sensitivity(_read_priced_book(spark, source_dir))


def severity_stress_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pure premium histograms for severity stress multipliers from 0.8 to 1.5."""
    return pricing.compute_stress_histograms(_read_priced_book(spark, source_dir))


def _read_priced_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.with_pure_premium(Sources(spark, source_dir).scored_book())


def _read_segmented_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.with_risk_segments(_read_priced_book(spark, source_dir))


def _price_reports(segmented_df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    return {
        "segment_profitability": lambda: pricing.segment_profitability(segmented_df),
        "price_validation": lambda: pricing.validate_prices(segmented_df),
    }


def _build_priced_master(
    sources: Sources,
    model_dir: str | None,
    allow_unconverged: bool,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Build the policy master, optionally pruned to `columns`, and add prices and risk segments.

    The sources are joined once. Both models, the quartiles and the prices reuse the materialized result.
    """
    master = masters.build_policy_master(
        sources.policies, sources.claims, sources.customers
    )
    selected = {name for column in columns for name in aliases.get_aliases(column)}
    master = materialize(
        master.select(*[name for name in master.columns if name in selected])
        if columns
        else master
    )
    frequency, severity = (
        _load_models(sources.spark, model_dir)
        if model_dir
        else _fit_models(sources, master)
    )
    for name, model in {"frequency": frequency, "severity": severity}.items():
        if not (model.course.converged or allow_unconverged):
            raise UnsuitableDataError(
                f"The {name} model has not converged in {model.course.steps} steps."
            )

    frequency_df = claim_models.with_expected_frequency(master, frequency)
    priced_df = pricing.with_pure_premium(
        claim_models.with_expected_severity(frequency_df, severity)
    )
    # Computing the quartiles takes several scans, so materialize just the pure premium column for it.
    return pricing.with_risk_segments(
        priced_df,
        pricing.compute_segment_edges(materialize(priced_df.select("pure_premium"))),
    )


def _load_models(spark: SparkSession, model_dir: str) -> list[LinearModel]:
    tables = [
        read_dataset(spark, storage.join(model_dir, name))
        for name in ("frequency_model", "severity_model")
    ]
    return [LinearModel.from_table(table) for table in tables]


def _fit_models(sources: Sources, policy_master: DataFrame) -> list[LinearModel]:
    def fit_frequency() -> LinearModel:
        design = designs.frequency_design(policy_master)
        return claim_models.fit_frequency(design.rows, design.layout)

    def fit_severity() -> LinearModel:
        design = read_severity_design(sources, policy_master)
        return claim_models.fit_severity(design.rows, design.layout)

    return list(
        run_concurrently(
            sources.spark, {"frequency": fit_frequency, "severity": fit_severity}
        ).values()
    )
