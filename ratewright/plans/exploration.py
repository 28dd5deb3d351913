"""Exploratory analysis of the portfolio: the full report job, plus individual statistics and chart datasets."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from ratewright.insurance import masters, studies
from ratewright.operators import fit_checks
from ratewright.operators.encoding import text_columns
from ratewright.plans.warehouse import build_full_policy_master
from ratewright.sources import aliases
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import Sources
from ratewright.sources.scratch import materialize, small_table

# Required columns per source table, validated before any of the five studies runs.
STUDY_COLUMNS = {
    "customers": ("customer_id", "age", "region", "bonus_malus"),
    "policies": ("customer_id", "vehicle_type", "annual_premium"),
    "claims": ("claim_amount", "claim_report_delay_days", "fraud_label"),
    "external_risk_factors": ("region",),
}


def exploratory_report(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all five studies, write their statistics and chart data, and return the nine findings."""
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    for table_name, df in sources.warehouse().items():
        aliases.standardize_columns(df, *STUDY_COLUMNS[table_name])
    master = studies.with_policy_measures(build_full_policy_master(sources))
    aliases.standardize_columns(master, "inflation", "region_risk_index")
    policies = materialize(
        master.drop(*text_columns(master, exclude=studies.BOX_PLOT_FACTORS))
    )
    claims = sources.claims
    gamma_fit = fit_checks.fit_gamma(claims, "claim_amount")
    tables = outputs.write_all(
        {
            "frequency_boxes": lambda: studies.frequency_boxes(policies),
            "severity_normal_qq": lambda: fit_checks.normal_qq(claims, "claim_amount"),
            "severity_gamma_qq": lambda: fit_checks.gamma_qq(
                claims, "claim_amount", gamma_fit
            ),
            "portfolio_overview": lambda: studies.portfolio_overview(policies),
            "portfolio_histograms": lambda: studies.portfolio_histograms(policies),
            "portfolio_density_curves": lambda: studies.portfolio_density_curves(
                policies
            ),
            "frequency_by_factor": lambda: studies.frequency_by_factor(policies),
            "frequency_correlations": lambda: studies.compute_policy_correlations(
                policies
            ),
            "frequency_dispersion": lambda: studies.claim_count_dispersion(
                policies, "total_claims_per_policy"
            ),
            "severity_moments": lambda: studies.severity_moments(claims),
            "severity_histograms": lambda: studies.severity_histograms(claims),
            "severity_gamma_fit": lambda: _build_gamma_fit_table(spark, gamma_fit),
            "fraud_rate_by_group": lambda: studies.fraud_rate_by_group(
                _read_claims_with_customers(sources)
            ),
            "fraud_amount_boxes": lambda: studies.fraud_amount_boxes(claims),
            "fraud_delay_density": lambda: studies.fraud_delay_density(claims),
            "fraud_median_gaps": lambda: studies.fraud_median_gaps(claims),
            "economic_sensitivity": lambda: studies.economic_sensitivity(policies),
        }
    )
    findings = studies.findings(
        overview=tables["portfolio_overview"],
        count_dispersion=tables["frequency_dispersion"],
        sensitivity=tables["economic_sensitivity"],
        moments=tables["severity_moments"],
        gaps=tables["fraud_median_gaps"],
    )
    return outputs.write("findings", findings)


def portfolio_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise exposure, frequency, premium, loss ratio and fraud, and flag a high-risk portfolio."""
    return studies.portfolio_overview(
        _read_policies_with_claims(Sources(spark, source_dir))
    )


def portfolio_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute histograms of claim frequency, loss ratio and exposure over all policies."""
    return studies.portfolio_histograms(
        _read_policies_with_claims(Sources(spark, source_dir))
    )


def portfolio_density_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate smooth density curves of claim frequency and loss ratio over all policies."""
    return studies.portfolio_density_curves(
        _read_policies_with_claims(Sources(spark, source_dir))
    )


def frequency_by_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the levels of age band, vehicle type, region and bonus-malus by mean claim frequency."""
    return studies.frequency_by_factor(
        _read_policies_with_customers(Sources(spark, source_dir))
    )


def frequency_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute box plot statistics of claim frequency by age band, vehicle type and region."""
    return studies.frequency_boxes(
        _read_policies_with_customers(Sources(spark, source_dir))
    )


def claim_count_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the variance-to-mean ratio of claim counts per policy to check for Poisson overdispersion."""
    return studies.claim_count_dispersion(
        _read_policies_with_claims(Sources(spark, source_dir)),
        "total_claims_per_policy",
    )


def policy_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations between all numeric columns of the policy master."""
    return studies.compute_policy_correlations(
        build_full_policy_master(Sources(spark, source_dir))
    )


def economic_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the sensitivity of loss ratio to inflation, and of claim frequency to regional risk."""
    return studies.economic_sensitivity(
        build_full_policy_master(Sources(spark, source_dir))
    )


def severity_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute summary statistics of claim amounts and flag a heavy-tailed distribution."""
    return studies.severity_moments(Sources(spark, source_dir).claims)


def severity_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute histograms of claim amounts on the raw and log scales."""
    return studies.severity_histograms(Sources(spark, source_dir).claims)


def severity_normal_qq(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute Q-Q plot points for all claim amounts against a normal distribution."""
    return fit_checks.normal_qq(Sources(spark, source_dir).claims, "claim_amount")


def severity_gamma_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a gamma distribution to the positive claim amounts by maximum likelihood."""
    return _build_gamma_fit_table(
        spark, fit_checks.fit_gamma(Sources(spark, source_dir).claims, "claim_amount")
    )


def severity_gamma_qq(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute Q-Q plot points for all positive claim amounts against their fitted gamma distribution."""
    return fit_checks.gamma_qq(Sources(spark, source_dir).claims, "claim_amount")


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the quartiles and the large-claim threshold of claim amounts, overall and per region."""
    return studies.approximate_amount_quantiles(
        _read_claims_with_customers(Sources(spark, source_dir))
    )


def fraud_rate_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank regions and vehicle types by claim fraud rate."""
    return studies.fraud_rate_by_group(
        _read_claims_with_customers(Sources(spark, source_dir))
    )


def fraud_amount_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute box plot statistics of claim amounts by fraud label."""
    return studies.fraud_amount_boxes(Sources(spark, source_dir).claims)


def fraud_delay_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute density histograms of reporting delay by fraud label, using shared bins."""
    return studies.fraud_delay_density(Sources(spark, source_dir).claims)


def fraud_median_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the median amount and delay of fraudulent and non-fraudulent claims, and their differences."""
    return studies.fraud_median_gaps(Sources(spark, source_dir).claims)


def _read_policies_with_claims(sources: Sources) -> DataFrame:
    return masters.build_policy_master(sources.policies, sources.claims)


def _read_policies_with_customers(sources: Sources) -> DataFrame:
    return masters.build_policy_master(
        sources.policies, sources.claims, sources.customers
    )


def _read_claims_with_customers(sources: Sources) -> DataFrame:
    return masters.build_claim_master(
        sources.claims, sources.policies, sources.customers
    )


def _build_gamma_fit_table(spark: SparkSession, fit: fit_checks.GammaFit) -> DataFrame:
    return small_table(
        spark,
        [astuple(fit)],
        "claim_count bigint, shape double, scale double, log_likelihood double",
    )
