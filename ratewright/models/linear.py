"""Poisson, Gamma and logistic regression models, fitted on Spark and scored with native column expressions."""

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, get, lit

from ratewright.functions.columns import ColumnOrName, named, quoted
from ratewright.models.newton import (
    LOGISTIC,
    ConvergenceInfo,
    Family,
    maximise_likelihood,
)
from ratewright.operators.encoding import FeatureLayout
from ratewright.sources.scratch import small_table

INTERCEPT = "const"
TOP_TERMS = 10

_SAVED_COLUMNS = """
    family string, position int, term string, category string, level string, coefficient double, std_error double,
    rank int, steps int, converged boolean
"""


@dataclass(frozen=True)
class LinearModel:
    """A fitted GLM. `coefficients` and `std_errors` list the intercept first, then the features in layout order."""

    family: str
    layout: FeatureLayout
    coefficients: tuple[float, ...]
    std_errors: tuple[float | None, ...]
    course: ConvergenceInfo

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        family: Family,
        layout: FeatureLayout,
        target: ColumnOrName,
        *,
        offset: ColumnOrName | None = None,
        weight: ColumnOrName | None = None,
        features: str | None = None,
        penalty: float = 0.0,
    ) -> "LinearModel":
        """Fit a model to the materialized `df`. If the features are already encoded, `features` names their column."""
        levels = {} if features else layout.levels
        training_df = df.select(
            named(target).cast("double").alias("target"),
            (lit(0.0) if offset is None else named(offset)).alias("offset"),
            (lit(1.0) if weight is None else named(weight)).alias("weight"),
            (named(features) if features else layout.numbers(df)).alias("numbers"),
            *[
                layout.level_number(category).alias(f"level_{index}")
                for index, category in enumerate(levels)
            ],
        )
        level_counts = [len(names) for names in levels.values()]
        term_count = len(layout.names) + 1
        coefficients, errors, convergence = maximise_likelihood(
            training_df, family, term_count, level_counts, penalty
        )
        std_errors = [None if math.isnan(error) else error for error in errors.tolist()]
        return cls(
            family.name,
            layout,
            tuple(coefficients.tolist()),
            tuple(std_errors),
            convergence,
        )

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.layout.names]

    def predict(self, offset: ColumnOrName | None = None) -> Column:
        """Return the predicted mean, or null if any numeric feature is null. Unseen levels use the reference level."""
        intercept, *weights = self.coefficients
        weight_iter = iter(weights)
        products = [
            f"{next(weight_iter)!r}D * double({quoted(name)})"
            for name in self.layout.numeric
        ]
        linear_predictor = expr(" + ".join([f"{intercept!r}D", *products]))
        for category, levels in self.layout.levels.items():
            effects = ", ".join(["0D", *(f"{next(weight_iter)!r}D" for _ in levels)])
            linear_predictor += get(
                expr(f"array({effects})"), self.layout.level_number(category)
            )
        if offset is not None:
            linear_predictor += named(offset)
        return (
            1 / (1 + exp(-linear_predictor))
            if self.family == LOGISTIC.name
            else exp(linear_predictor)
        )

    def coefficient_table(
        self, spark: SparkSession, top_n: int | None = None
    ) -> DataFrame:
        """Rank terms by descending absolute coefficient. `exp_coefficient` is the multiplicative effect per unit."""
        terms = sorted(
            zip(self.terms, self.coefficients, self.std_errors, strict=True),
            key=lambda term: (-abs(term[1]), term[0]),
        )
        ranked = [(*term, rank) for rank, term in enumerate(terms[:top_n], start=1)]
        df = small_table(
            spark,
            ranked,
            "term string, coefficient double, std_error double, impact_rank int",
        )
        return df.selectExpr(
            *df.columns[:-1], "exp(coefficient) AS exp_coefficient", "impact_rank"
        )

    def significance_table(self, spark: SparkSession) -> DataFrame:
        """Return the Wald test and 95% confidence interval for each term that has a nonzero standard error."""
        z_crit, rows = NormalDist().inv_cdf(0.975), []
        for term, coef, std_error in zip(
            self.terms, self.coefficients, self.std_errors, strict=True
        ):
            if std_error:
                p_value = math.erfc(abs(coef / std_error) / math.sqrt(2))
                rows.append(
                    (
                        term,
                        coef,
                        coef / std_error,
                        p_value,
                        coef - z_crit * std_error,
                        coef + z_crit * std_error,
                    )
                )
        schema = "term string, coefficient double, z_value double, p_value double, ci_low double, ci_high double"
        return small_table(spark, rows, schema)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model, including its categorical levels, to a DataFrame with one row per term."""
        term_levels = [(None, None)] * (
            1 + len(self.layout.numeric)
        ) + self.layout.indicator_levels
        rows = [
            (
                self.family,
                position,
                term,
                *term_levels[position],
                self.coefficients[position],
                self.std_errors[position],
            )
            for position, term in enumerate(self.terms)
        ]
        return small_table(
            spark, [(*row, *self.course) for row in rows], _SAVED_COLUMNS
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        rows = sorted(df.collect(), key=lambda row: row.position)
        levels = {}
        for row in rows:
            if row.category is not None:
                levels[row.category] = (*levels.get(row.category, ()), row.level)
        layout = FeatureLayout(
            tuple(row.term for row in rows[1:] if row.category is None), levels
        )
        coefficients, std_errors = zip(
            *((row.coefficient, row.std_error) for row in rows), strict=True
        )
        return cls(
            rows[0].family,
            layout,
            coefficients,
            std_errors,
            ConvergenceInfo(*(rows[0][name] for name in ConvergenceInfo._fields)),
        )
