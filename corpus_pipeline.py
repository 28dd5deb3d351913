"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and weight by source."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_benchmark_text),
    ("secret_scan", stages.redact_secrets),
    ("source_mix", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the `documents` and `benchmark` tables in `sf_dir`."""
    return stages.run_stages(spark, STAGES, sf_dir)
