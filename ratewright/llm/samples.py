"""Size-limited stratified sampling of training data. Results do not depend on row order or partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from ratewright.errors import UnsuitableDataError
from ratewright.functions.columns import uniform
from ratewright.sources.scratch import small_table

# Oversample by this factor so that enough rows remain after deduplication.
_OVERSAMPLING_FACTOR = 2


def downsample_by_class(
    examples: DataFrame, sample_size: int, max_classes: int, seed: int
) -> DataFrame:
    """Downsample to enough rows to select `sample_size` per non-null `label`, adding the original `class_size`.

    Each class is sampled at its own rate without a shuffle, so downstream row counts stay small even for large classes.
    """
    class_counts = (
        examples.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(count("*").alias("class_size"))
    )
    classes = class_counts.take(max_classes + 1)
    if len(classes) > max_classes:
        raise UnsuitableDataError(f"The labels have more than {max_classes} classes.")
    joined = examples.join(
        broadcast(small_table(examples.sparkSession, classes, class_counts.schema)),
        "label",
    )
    return joined.filter(
        uniform(seed, *examples.columns) * col("class_size")
        < _OVERSAMPLING_FACTOR * sample_size
    )


def sample_distinct_texts(
    downsampled: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most `sample_size` distinct texts per label from the output of `downsample_by_class`.

    The result has the columns (label, class_size, text, draw).
    """
    texts = (
        downsampled.select("label", "class_size", "text")
        .distinct()
        .withColumn("draw", uniform(seed, "text"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    return (
        texts.withColumn("position", row_number)
        .filter(col("position") <= sample_size)
        .drop("position")
    )


def sample_per_class(
    examples: DataFrame, sample_size: int, max_classes: int, seed: int
) -> DataFrame:
    """Sample at most `sample_size` distinct non-null texts per non-null label from rows of (doc_id, label, text)."""
    return sample_distinct_texts(
        downsample_by_class(
            examples.filter("text IS NOT NULL"), sample_size, max_classes, seed
        ),
        sample_size,
        seed,
    )
