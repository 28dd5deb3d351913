"""Readers for Parquet, CSV with a header, and versioned tables written by other jobs."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property, partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    count_if,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from ratewright.errors import MissingSourceError
from ratewright.functions.columns import named
from ratewright.functions.parsing import parse_lenient, nullify_missing_markers
from ratewright.session import run_concurrently, get_setting
from ratewright.sources import aliases, schemas, storage
from ratewright.sources.csv_format import csv_reader
from ratewright.sources.scratch import small_table
from ratewright.sources.tables import Table

SUFFIXES = (".parquet", "", ".csv")

# Candidate relative paths of the scored book: a source dataset, or the output of the pricing or modelling job.
BOOK_LOCATIONS = (
    "scored_portfolio",
    "priced_policies",
    "scored_policies",
    "modeling_dataset",
    "portfolio",
)


def resolve_location(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return the first of `locations` that exists, as given or with a Parquet or CSV suffix."""
    candidates = [
        f"{location}{suffix}"
        for location in map(str, locations)
        for suffix in (("",) if location.endswith((".parquet", ".csv")) else SUFFIXES)
    ]
    for candidate in candidates:
        if storage.exists(spark, candidate):
            return candidate
    raise MissingSourceError(f"No dataset found; tried {', '.join(candidates)}.")


def read_dataset(
    spark: SparkSession, *locations: str, declared: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the first dataset that exists among `locations`.

    Columns in `declared` are renamed from any known alias and cast to their declared type. The standard
    name takes precedence over an alias if both are present. Other columns pass through. Missing columns
    are not added, so each job can choose between applying a default and raising a clear error.
    """
    declared = declared or {}
    dfs = [
        _conform_to_schema(df, declared)
        for df in _read_raw_parts(spark, resolve_location(spark, locations), declared)
    ]
    return reduce(_union_by_name, dfs)


def count_cast_failures(
    spark: SparkSession, location: str, declared: Mapping[str, str]
) -> dict[str, int]:
    """Count the values that `read_dataset` fails to cast, per declared column. Zero counts are omitted.

    Counting requires a scan only when the source types differ from the declared types.
    """
    counts = defaultdict(int)
    for df in _read_raw_parts(spark, resolve_location(spark, [location]), declared):
        dtypes, agg_exprs = dict(df.dtypes), []
        for column, name in _resolve_source_columns(df.columns, declared).items():
            if dtypes[name] != declared[column]:
                raw_value = (
                    nullify_missing_markers(named(name))
                    if dtypes[name] == "string"
                    else named(name)
                )
                cast_failed = (
                    raw_value.isNotNull()
                    & _cast_column(name, dtypes[name], declared[column]).isNull()
                )
                agg_exprs.append(count_if(cast_failed).alias(column))
        for column, count in (
            df.agg(*agg_exprs).first().asDict().items() if agg_exprs else ()
        ):
            counts[column] += count
    return {column: count for column, count in counts.items() if count}


def _read_raw_parts(
    spark: SparkSession, path: str, declared: Mapping[str, str]
) -> list[DataFrame]:
    """Read the raw dataset. CSV files are grouped by header because Spark maps CSV columns by position."""
    is_folder = storage.is_folder(spark, path)
    if is_folder and Table(spark, path).exists():
        return [Table(spark, path).read()]
    if not (
        path.endswith(".csv")
        or (is_folder and storage.has_match(spark, path, "*.{csv,csv.gz}"))
    ):
        return [spark.read.parquet(path)]
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    files_by_header = defaultdict(list)
    for file, header in run_concurrently(
        spark, {file: partial(storage.first_line, spark, file) for file in files}
    ).items():
        if header is not None:
            files_by_header[header].append(storage.escape_glob(file))
    if len(files_by_header) < 2:
        return [_read_csv(spark, [path], declared)]
    return [
        _read_csv(spark, group, declared, basePath=path)
        for group in files_by_header.values()
    ]


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Union two DataFrames by name, casting undeclared columns with incompatible inferred types to string."""
    types = [
        {
            field.name: isinstance(field.dataType, NumericType) or field.dataType
            for field in df.schema
        }
        for df in (upper, lower)
    ]
    casts = {
        name: named(name).cast("string")
        for name, dtype in types[0].items()
        if types[1].get(name, dtype) != dtype
    }
    return upper.withColumns(casts).unionByName(
        lower.withColumns(casts), allowMissingColumns=True
    )


def _resolve_source_columns(
    columns: Sequence[str], declared: Mapping[str, str]
) -> dict[str, str]:
    """Map declared columns to their source names. Aliases of ID columns are ignored, as they often hold strings."""
    resolved = {
        column: (
            column
            if column in columns or column.endswith("_id")
            else aliases.find_column(columns, column)
        )
        for column in declared
    }
    return {column: name for column, name in resolved.items() if name in columns}


def _read_csv(
    spark: SparkSession, paths: list[str], declared: Mapping[str, str], **options: str
) -> DataFrame:
    """Read CSV with declared columns as strings, to be cast by name. Only undeclared columns trigger schema inference.

    If no field contains a line break, set spark.ratewright.csv.multiLine=false to split large files across tasks.
    """
    reader = partial(
        csv_reader, spark, get_setting(spark, "csv.multiLine", True).lower() == "true"
    )
    df = reader().load(paths, **options)
    declared_names = set(_resolve_source_columns(df.columns, declared).values())
    if declared_names.issuperset(df.columns):
        return df
    inferred = reader().load(paths, inferSchema=True, **options).schema
    fields = [
        StructField(field.name, StringType()) if field.name in declared_names else field
        for field in inferred
    ]
    return reader().schema(StructType(fields)).load(paths, **options)


def _conform_to_schema(df: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    source_names = _resolve_source_columns(df.columns, declared)
    if all(
        name == column and dtypes[name] == declared[column]
        for column, name in source_names.items()
    ):
        return df
    casts = [
        _cast_column(name, dtypes[name], declared[column]).alias(column)
        for column, name in source_names.items()
    ]
    passthrough = [
        named(name)
        for name in df.columns
        if name not in source_names and name not in source_names.values()
    ]
    return df.select(*casts, *passthrough)


def _cast_column(name: str, source_type: str, declared_type: str) -> Column:
    """Cast a column, nulling invalid values. Invalid ID strings raise, since null keys would silently break joins."""
    if source_type == declared_type:
        return named(name)
    if source_type != "string":
        return named(name).try_cast(declared_type)
    text = nullify_missing_markers(named(name))
    parsed = parse_lenient(text, declared_type)
    if not name.endswith("_id"):
        return parsed
    error_message = concat(lit(f"{name} must be a whole number, but holds "), text)
    return when(text.isNotNull(), coalesce(parsed, raise_error(error_message)))


class Sources:
    """The datasets in a source directory. Each is loaded lazily, so only those a job uses need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def read(self, name: str) -> DataFrame:
        """Read the source `name` with its declared schema."""
        return read_dataset(
            self.spark,
            storage.join(self.folder, name),
            declared=schemas.DECLARED_SCHEMAS[name],
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def policies(self) -> DataFrame:
        return aliases.standardize_columns(self.read("policies"), "policy_id")

    @cached_property
    def claims(self) -> DataFrame:
        return aliases.standardize_columns(self.read("claims"), "policy_id")

    @cached_property
    def regions(self) -> DataFrame:
        return self.read("external_risk_factors")

    def scored_book(self, locations: Sequence[str] = BOOK_LOCATIONS) -> DataFrame:
        """Read the scored book from the first existing location. Relative paths resolve against this directory."""
        paths = [
            location if "://" in location else storage.join(self.folder, location)
            for location in locations
        ]
        book = read_dataset(self.spark, *paths, declared=schemas.SCORED_PORTFOLIO)
        if (
            "fraud_label" not in book.columns
            and "fraud_count_per_policy" in book.columns
        ):
            return book.withColumn(
                "fraud_label", expr("int(fraud_count_per_policy > 0)")
            )
        return book

    def book_with(self, *columns: str) -> DataFrame:
        """Return the scored book with `columns` renamed to their standard names, raising if any is missing."""
        return aliases.standardize_columns(self.scored_book(), *columns)

    def unreadable_values(self) -> DataFrame:
        """Count the values that failed to cast and were read as null, per warehouse source and column."""
        counts = [
            (name, *item)
            for name in self.warehouse()
            for item in count_cast_failures(
                self.spark,
                storage.join(self.folder, name),
                schemas.DECLARED_SCHEMAS[name],
            ).items()
        ]
        return small_table(
            self.spark,
            counts,
            "table_name string, column_name string, unreadable bigint",
        )

    def warehouse(self) -> dict[str, DataFrame]:
        """Return the four warehouse source tables, keyed by name."""
        return {
            "customers": self.customers,
            "policies": self.policies,
            "claims": self.claims,
            "external_risk_factors": self.regions,
        }
