"""Versioned output tables with atomic overwrite, append and upsert.

Each write goes to a new numbered subdirectory and is committed by creating its marker file. An interrupted
write therefore leaves the previous version readable, and existing files are never deleted or overwritten.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import StructType

from ratewright.errors import MissingSourceError
from ratewright.sources import storage
from ratewright.sources.csv_format import csv_reader, write_csv

MARKER = "_COMPLETE"
FULL, CHANGES = "full", "changes"
_PART_NAMES = f"v{'[0-9]' * 10}-*-????????"

# Keyed tables merge their change sets on read. Beyond this limit, they are compacted into a full snapshot.
MAX_CHANGE_SETS = 32


@dataclass(frozen=True, order=True)
class _Part:
    version: int
    kind: str
    path: str


class Table:
    """A table stored as a directory of numbered versions. If `key` is set, added rows are upserted by that key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.key = key
        self.file_format = file_format

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next((part.version for part in self._newest_first()), None)

    def folders(self) -> list[str]:
        """Return the current data directories. `replace` and `compact` leave just one, which any reader can open."""
        return [part.path for part in self._current_parts()]

    def exists(self) -> bool:
        return self.version() is not None

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as a full snapshot and read it back. Idempotent for a given `version`."""
        return self._write(df, FULL, version)

    def add(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append `df`, or upsert it by key, as a change set whose write cost is independent of the table size."""
        written_df = self._write(df, CHANGES, version)
        if self.key and self.is_fragmented():
            self.compact()
        return written_df

    def is_fragmented(self) -> bool:
        return len(self._current_parts()) > MAX_CHANGE_SETS

    def compact(self) -> None:
        """Rewrite the table as one full snapshot, so readers no longer open every change set."""
        self.replace(self.read(), self.version())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current version. Key, format and schema come from the commit marker, so only the path is needed.

        `key_filter` can filter rows by key before versions are merged, limiting the merge cost to the matching rows.
        """
        parts = self._current_parts()
        if not parts:
            raise MissingSourceError(f"No complete version of {self.path}.")
        key = self._description(parts[-1])["key"]
        if key is None or len(parts) == 1:
            return key_filter(self._scan(parts))
        changes = self._newest_rows(parts[1:], key, key_filter)
        return (
            key_filter(self._scan(parts[:1]))
            .join(changes, key, "left_anti")
            .select(changes.columns)
            .union(changes)
        )

    def changes_after(self, version: int) -> DataFrame | None:
        """Return the rows added after `version`, for incremental updates of derived tables.

        Return None if there are no newer change sets, or if expiry or an overwrite has left a gap in them.
        """
        parts = [part for part in self._parts_from(version + 1) if part.kind == CHANGES]
        return (
            self._scan(parts)
            if parts and len(parts) == self.version() - version
            else None
        )

    def superseded(self) -> list[str]:
        """Return the subdirectories that the current version no longer needs, for a retention job to expire."""
        current = self._current_parts()
        return [part.path for part in self._parts_from(0) if part < current[0]]

    def _newest_first(self) -> Iterator[_Part]:
        """Yield committed parts, newest first. Markers are checked lazily, so older parts add only listing cost."""
        names = (
            name.split("-")
            for name in storage.list_names(self.spark, self.path, _PART_NAMES)
        )
        parts = [
            _Part(int(name[0][1:]), name[1], storage.join(self.path, "-".join(name)))
            for name in names
        ]
        for part in sorted(parts, reverse=True):
            if storage.exists(self.spark, storage.join(part.path, MARKER)):
                yield part

    def _parts_from(self, version: int) -> list[_Part]:
        return sorted(
            takewhile(lambda part: part.version >= version, self._newest_first())
        )

    def _current_parts(self) -> list[_Part]:
        parts = []
        for part in self._newest_first():
            parts.append(part)
            if part.kind == FULL:
                break
        return parts[::-1]

    def _write(self, df: DataFrame, kind: str, version: int | None) -> DataFrame:
        if version is None:
            version = next((part.version + 1 for part in self._newest_first()), 0)
        committed = [
            part
            for part in self._parts_from(version)
            if (part.version, part.kind) == (version, kind)
        ]
        if committed:
            return self._scan(committed)
        path = storage.join(self.path, f"v{version:010d}-{kind}-{uuid.uuid4().hex[:8]}")
        if self.file_format == "csv":
            write_csv(df, path)
        else:
            df.write.parquet(path)
        description = {
            "format": self.file_format,
            "key": self.key,
            "schema": df.schema.jsonValue(),
        }
        storage.write_text(
            self.spark, storage.join(path, MARKER), json.dumps(description)
        )
        return self._load([path], description)

    def _description(self, part: _Part) -> dict:
        return json.loads(
            storage.read_text(self.spark, storage.join(part.path, MARKER))
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self._load([part.path for part in parts], self._description(parts[-1]))

    def _load(self, paths: list[str], description: dict) -> DataFrame:
        reader = (
            csv_reader(self.spark)
            if description["format"] == "csv"
            else self.spark.read.format("parquet")
        )
        return reader.schema(StructType.fromJson(description["schema"])).load(paths)

    def _newest_rows(
        self, parts: list[_Part], key: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = self._scan(parts)
        if len(parts) == 1:
            return key_filter(df)
        window = Window.partitionBy(key).orderBy(desc("_file"))
        with_file_path = key_filter(df.withColumn("_file", col("_metadata.file_path")))
        return (
            with_file_path.withColumn("_age", rank().over(window))
            .filter("_age = 1")
            .select(df.columns)
        )
