"""CSV dialect for sources and exports: header row, UTF-8, quotes escaped by doubling, no whitespace trimming."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}


def csv_reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    """Return a CSV reader that distinguishes `""` (empty string) from an unquoted empty field (null).

    `multi_line` preserves line breaks in quoted fields, at the cost of reading each file in a single task.
    """
    return spark.read.format("csv").options(
        **_DIALECT, multiLine=multi_line, nullValue="\0"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, each with a header row."""
    df.write.options(
        **_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
