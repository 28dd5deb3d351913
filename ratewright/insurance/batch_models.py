"""The three models of the modelling batch as one saved set, with all that scoring another book takes."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from ratewright.errors import MissingSourceError
from ratewright.insurance import pricing
from ratewright.insurance.modeling import Preparation
from ratewright.models.forest import Forest
from ratewright.models.linear import LinearModel
from ratewright.operators.cleaning import literal
from ratewright.sources.outputs import Outputs

MODEL_TABLES = {
    "frequency": "batch_frequency_model",
    "severity": "batch_severity_model",
    "fraud": "batch_fraud_trees",
}
PREPARATION_TABLE = "batch_preparation"

_FILL_PREFIX = "fill_"


@dataclass(frozen=True)
class BatchModels:
    """Fitted models. `severity` is None if there were too few claim costs, and `fraud` if there was only one class."""

    preparation: Preparation
    frequency: LinearModel
    severity: LinearModel | None = None
    fraud: Forest | None = None

    @classmethod
    def load(cls, outputs: Outputs) -> "BatchModels":
        """Load the models saved by one run. Raise `MissingSourceError` if a later run partially overwrote them."""
        metadata = outputs.table(PREPARATION_TABLE).read().first()
        models = {}
        for name, version in metadata.versions.asDict().items():
            table = outputs.table(MODEL_TABLES[name])
            if table.version() != version:
                raise MissingSourceError(
                    f"The saved models are incomplete: {table.path} is not at version {version}."
                )
            models[name] = (Forest if name == "fraud" else LinearModel).from_table(
                table.read()
            )
        fill_values = {
            name.removeprefix(_FILL_PREFIX): value
            for name, value in metadata.asDict().items()
            if name.startswith(_FILL_PREFIX)
        }
        return cls(
            Preparation(metadata.premium, fill_values, metadata.large_amount), **models
        )

    def lacking_columns(self, df: DataFrame) -> list[str]:
        layout = self.frequency.layout
        return [
            name for name in (*layout.numeric, *layout.levels) if name not in df.columns
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Price and score preprocessed rows. Severity is 0 and fraud probability is null if their model is missing.

        Null or missing numeric features default to 0, as do the indicators of a missing categorical feature.
        """
        layout = self.frequency.layout
        missing_columns = self.lacking_columns(df)
        null_columns = {
            name: lit(None).cast("string" if name in layout.levels else "double")
            for name in missing_columns
        }
        predictions = {
            "expected_claim_frequency": self.frequency.predict(),
            "expected_claim_severity": (
                lit(0.0) if self.severity is None else self.severity.predict()
            ),
        }
        df = (
            df.withColumns(null_columns)
            .fillna(0, list(layout.numeric))
            .withColumns(predictions)
        )
        priced_df = pricing.with_pure_premium(df, undefined_ratio_is_zero=True)
        if self.fraud is None:
            return priced_df.drop(*missing_columns).withColumn(
                "fraud_probability", lit(None).cast("double")
            )
        return self.fraud.score(priced_df, priced_df.drop(*missing_columns).columns)


def save_preparation(
    outputs: Outputs, preparation: Preparation, model_names: Iterable[str]
) -> None:
    """Save the preprocessing state with the named models' versions. The models must already be saved in `outputs`."""
    versions = struct(
        *[
            lit(outputs.table(MODEL_TABLES[name]).version()).alias(name)
            for name in model_names
        ]
    )
    metadata_df = outputs.spark.range(1, numPartitions=1).select(
        versions.alias("versions"),
        lit(preparation.premium).alias("premium"),
        lit(preparation.large_amount).cast("double").alias("large_amount"),
        *[
            literal(value).alias(_FILL_PREFIX + name)
            for name, value in preparation.fills.items()
        ],
    )
    outputs.write(PREPARATION_TABLE, metadata_df)
