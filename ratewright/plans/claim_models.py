"""Jobs that train, evaluate and save the claim frequency and claim severity models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ratewright.insurance import claim_models, designs, masters, studies
from ratewright.models import fit_statistics
from ratewright.models.linear import TOP_TERMS, LinearModel
from ratewright.operators.fit_checks import normal_qq
from ratewright.operators.sampling import SEED, TEST_SHARE, is_test_row
from ratewright.session import run_concurrently
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources
from ratewright.sources.scratch import small_table

log = logging.getLogger(__name__)


def frequency_design(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the claim frequency design matrix: target, exposure offset, interactions and one-hot indicators."""
    return read_frequency_design(Sources(spark, source_dir)).encoded()


def frequency_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the frequency model on the full portfolio and return its coefficients, largest effect first."""
    design = read_frequency_design(Sources(spark, source_dir))
    return claim_models.fit_frequency(design.rows, design.layout).coefficient_table(
        spark
    )


def frequency_model_run(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train, evaluate and save the claim frequency model, and return each policy's expected claim count."""
    design = read_frequency_design(Sources(spark, source_dir))
    df = design.rows.withColumn("is_test", is_test_row("policy_id", test_share, seed))
    train_df = df.filter("NOT is_test")
    model = claim_models.fit_frequency(train_df, design.layout)
    scored_df = df.select(
        "policy_id",
        "claim_count",
        "is_test",
        model.predict("log_exposure").alias("expected_claims"),
    )
    output_tables = Outputs(spark, output_dir).write_all(
        {
            "frequency_model": lambda: model.to_table(spark),
            "frequency_top_terms": lambda: model.coefficient_table(spark, TOP_TERMS),
            "frequency_significance": lambda: model.significance_table(spark),
            "frequency_fit": lambda: _build_fit_summary_table(
                spark, [_frequency_fit_summary(train_df, model)]
            ),
            "frequency_test_metrics": lambda: claim_models.compute_frequency_metrics(
                scored_df.filter("is_test")
            ),
            "frequency_training_dispersion": lambda: studies.claim_count_dispersion(
                train_df, "claim_count"
            ),
        }
    )
    for row in (
        output_tables["frequency_training_dispersion"].filter("overdispersed").collect()
    ):
        log.warning(
            "Claim counts are overdispersed: their variance is %.2f times their mean.",
            row.dispersion,
        )
    return scored_df


def frequency_score_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate a scored portfolio's predicted claim counts against the actual counts."""
    portfolio_df = Sources(spark, source_dir).book_with(
        "claim_count", "expected_claim_frequency"
    )
    return claim_models.compute_frequency_metrics(
        portfolio_df, "claim_count", "expected_claim_frequency"
    )


def severity_design(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the claim severity design matrix from complete, positive claims and their initial estimates."""
    return read_severity_design(Sources(spark, source_dir)).encoded()


def severity_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the severity model on all valid claims and return its coefficients, largest effect first."""
    design = read_severity_design(Sources(spark, source_dir))
    return claim_models.fit_severity(design.rows, design.layout).coefficient_table(
        spark
    )


def severity_model_run(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train, evaluate and save the claim severity model, and return each claim's expected amount and residual."""
    design = read_severity_design(Sources(spark, source_dir))
    model, scored_df = _fit_severity_with_holdout(design, test_share, seed)
    test_df = scored_df.filter("is_test")
    Outputs(spark, output_dir).write_all(
        {
            "severity_model": lambda: model.to_table(spark),
            "severity_top_terms": lambda: model.coefficient_table(spark, TOP_TERMS),
            "severity_significance": lambda: model.significance_table(spark),
            "severity_fit": lambda: _build_fit_summary_table(
                spark, [_severity_fit_summary(scored_df.filter("NOT is_test"), model)]
            ),
            "severity_test_residual_qq": lambda: normal_qq(test_df, "residual"),
            "severity_test_metrics": lambda: claim_models.compute_severity_metrics(
                test_df
            ),
            "severity_test_residual_tails": lambda: claim_models.summarize_residual_tails(
                test_df
            ),
            "severity_test_residual_histogram": lambda: claim_models.compute_residual_histogram(
                test_df
            ),
        }
    )
    return scored_df.select(
        "claim_id", "claim_amount", "is_test", "expected_amount", "residual"
    )


def severity_residual_diagnostics(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check the severity model's residuals for heavy tails, and write their histogram and Q-Q plot data."""
    design = read_severity_design(Sources(spark, source_dir))
    outputs = Outputs(spark, output_dir)
    scored_df = claim_models.with_residuals(
        design.rows, claim_models.fit_severity(design.rows, design.layout)
    )
    residuals_df = outputs.write(
        "severity_residuals",
        scored_df.select("claim_id", "expected_amount", "residual"),
    )
    outputs.write_all(
        {
            "severity_residual_histogram": lambda: claim_models.compute_residual_histogram(
                residuals_df
            ),
            "severity_residual_qq": lambda: normal_qq(residuals_df, "residual"),
        }
    )
    return claim_models.summarize_residual_tails(residuals_df)


def severity_score_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate a scored portfolio's predicted severity against the actual average cost per claim."""
    loss_col = "total_claim_amount_per_policy"
    portfolio_df = Sources(spark, source_dir).book_with(
        "claim_count", loss_col, "expected_claim_severity"
    )
    df = portfolio_df.filter(f"claim_count > 0 AND {loss_col} > 0").withColumn(
        "severity", portfolio_df[loss_col] / portfolio_df.claim_count
    )
    return claim_models.compute_severity_metrics(
        df, "severity", "expected_claim_severity", "policy_count"
    )


def claim_model_fit_summary(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate both regressions on the full portfolio before pricing: deviance, likelihood and convergence.

    Also writes the significance of each term, and Q-Q plot data for a severity model's holdout residuals.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    readers = {
        "frequency": lambda: read_frequency_design(sources),
        "severity": lambda: read_severity_design(sources),
    }
    policy_design, claim_design = run_concurrently(spark, readers).values()

    def evaluate_frequency() -> tuple:
        model = claim_models.fit_frequency(policy_design.rows, policy_design.layout)
        outputs.write("frequency_significance", model.significance_table(spark))
        return _frequency_fit_summary(policy_design.rows, model)

    def evaluate_severity() -> tuple:
        model = claim_models.fit_severity(claim_design.rows, claim_design.layout)
        outputs.write("severity_significance", model.significance_table(spark))
        return _severity_fit_summary(claim_design.rows, model)

    def write_holdout_qq() -> None:
        _, scored_df = _fit_severity_with_holdout(claim_design, test_share, seed)
        outputs.write(
            "severity_test_residual_qq",
            normal_qq(scored_df.filter("is_test"), "residual"),
        )

    fits = run_concurrently(
        spark,
        {
            "frequency": evaluate_frequency,
            "severity": evaluate_severity,
            "held_out": write_holdout_qq,
        },
    )
    return outputs.write(
        "claim_model_fits",
        _build_fit_summary_table(spark, [fits["frequency"], fits["severity"]]),
    )


def _fit_severity_with_holdout(
    design: designs.Design, test_share: float, seed: int
) -> tuple[LinearModel, DataFrame]:
    df = design.rows.withColumn("is_test", is_test_row("claim_id", test_share, seed))
    model = claim_models.fit_severity(df.filter("NOT is_test"), design.layout)
    return model, claim_models.with_residuals(df, model)


def _frequency_fit_summary(df: DataFrame, model: LinearModel) -> tuple:
    stats = fit_statistics.poisson_statistics(df, model, "claim_count", "log_exposure")
    return "frequency", *stats, model.course.steps, model.course.converged


def _severity_fit_summary(df: DataFrame, model: LinearModel) -> tuple:
    stats = fit_statistics.gamma_statistics(df, model, "claim_amount")
    return "severity", *stats, model.course.steps, model.course.converged


def _build_fit_summary_table(spark: SparkSession, fits: list[tuple]) -> DataFrame:
    return small_table(
        spark,
        fits,
        f"model string, {fit_statistics.COLUMNS}, iterations int, converged boolean",
    )


def read_frequency_design(sources: Sources) -> designs.Design:
    policy_master = masters.build_policy_master(
        sources.policies, sources.claims, sources.customers
    )
    return designs.frequency_design(policy_master)


def read_severity_design(
    sources: Sources, policy_master: DataFrame | None = None
) -> designs.Design:
    """Build the severity design. A stored `policy_master` avoids the customer join unless claims have `customer_id`."""
    use_policy_master = (
        policy_master is not None and "customer_id" not in sources.claims.columns
    )
    parent_dfs = (
        (policy_master, None)
        if use_policy_master
        else (sources.policies, sources.customers)
    )
    return designs.build_severity_design(
        masters.build_claim_master(sources.claims, *parent_dfs, each_once=True)
    )
