"""The output directory for a job's tables, exports and reports."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import SettingsError
from ratewright.session import run_concurrently
from ratewright.sources import scratch, storage
from ratewright.sources.csv_format import csv_reader, write_csv
from ratewright.sources.tables import Table

log = logging.getLogger(__name__)


class Outputs:
    """Named output tables under `folder`, which defaults to a new path in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = str(folder or scratch.new_scratch_path(spark, "output"))

    def table(
        self, name: str, key: str | None = None, file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, storage.join(self.folder, name), key, file_format)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table `name` and read it back, so downstream steps do not recompute `df`."""
        table = self.table(name, file_format=file_format)
        written_df = table.replace(df)
        log.info("Wrote %s to %s", name, *table.folders())
        return written_df

    def export(self, name: str, df: DataFrame, folder: str | None = None) -> DataFrame:
        """Write CSV with a header to a new `folder`, or to the table `name` by default, and read it back."""
        if folder is None:
            return self.write(name, df, file_format="csv")
        if storage.exists(self.spark, folder):
            raise SettingsError(
                f"{folder} exists already, and an export never overwrites anything."
            )
        write_csv(df, str(folder))
        log.info("Exported %s to %s", name, folder)
        return (
            csv_reader(self.spark).schema(df.schema).load(storage.escape_glob(folder))
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )
