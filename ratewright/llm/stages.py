"""Pipeline stages that turn raw documents into a training mix. Each stage consumes the previous stage's output.

All stages pass extra columns through and return an empty DataFrame for empty input. The first stage drops null and
empty texts; the next three would leave them unchanged, and the mix never samples them. The second stage deduplicates
rows with the same ID and text; the other stages evaluate each row independently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ratewright.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    secret_scan,
)
from ratewright.llm.jobs import MIX_BUDGET, MIX_EPOCHS, MIX_WEIGHTS, read_table
from ratewright.sources import scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop texts without letters, and texts for which no labelled language is more likely than the rest combined."""
    return language.filter_by_language(docs, language.fit(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of 5-word shingles), keeping the smallest ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents with 5% or more of their text in the benchmark table of `source_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, source_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute `n_chars` if present. No documents are dropped."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.fit(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Build the default training mix, with one row per sampled copy of a document."""
    return mixing.mix(docs, mixing.cyclic_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], source_dir: str
) -> DataFrame:
    """Run `stages` on the documents in `source_dir`, materializing each result as Parquet in shared scratch storage.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, source_dir, "documents")
    for _, stage in stages:
        path = scratch.new_scratch_path(spark, "stage")
        with scratch.cleaned_up(spark):
            result = stage(spark, docs, source_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
