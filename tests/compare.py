"""Helpers for comparing Spark results with DuckDB results and hand-computed values."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.readers import read_dataset
from tests import books


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in books.DECLARED_SCHEMAS:
            if (Path(source_dir) / f"{name}.parquet").exists():
                connection.register(name, books.read(source_dir, name))
        return connection.sql(query).to_arrow_table()


def to_sorted_pandas(data: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return table.to_pandas().sort_values(list(sort_columns), ignore_index=True)


def output(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    return read_dataset(spark, str(output_dir / name))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared within `tolerance`."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name], tolerance)
        }
        assert not mismatches, row


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict) -> list[str]:
        exact_values = [
            str(value) for name, value in row.items() if name not in float_columns
        ]
        return exact_values + [
            "" if row[name] is None else f"{row[name] + 0:.9e}"
            for name in float_columns
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
