"""Exactly-once processing of file streams with duplicate and late-arriving records.

Records can arrive arbitrarily late, so a watermark cannot bound the state that `dropDuplicates` would need.
Each micro-batch is instead deduplicated against a table of previously seen keys. That table is kept in
shared storage rather than on the executors, is compacted as it grows, and is scanned but not shuffled.

Writes are idempotent because table versions are derived from the batch ID. When Spark replays a batch
after a restart, committed writes are skipped and the rest are retried.
"""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ratewright.operators.joins import prefilter_by_keys
from ratewright.sources import schemas, storage
from ratewright.sources.outputs import Outputs
from ratewright.sources.readers import resolve_location
from ratewright.sources.scratch import cleaned_up, small_table
from ratewright.sources.tables import Table

MAX_FILES_PER_BATCH = 1000

# Limits the number of key ranges per batch that are pushed down to the scan of the seen-keys table.
KEY_RANGES = 16


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of distinct `records`, each with an occurrence count (`deliveries`) and an `is_new` flag."""

    records: DataFrame
    version: int

    @property
    def new(self) -> DataFrame:
        """The records whose keys were not seen in any earlier batch."""
        return self.records.filter("is_new").drop("deliveries", "is_new")


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet source `name` as a stream with its declared schema."""
    path = resolve_location(spark, [storage.join(source_dir, name)])
    if not storage.is_folder(spark, path):
        # A file stream requires a directory or a glob, so wrap a single file in a glob that matches only that file.
        folder, file_name = posixpath.split(path)
        path = storage.join(folder, f"{{{file_name}}}")
    reader = spark.readStream.schema(schemas.to_ddl(schemas.DECLARED_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH).parquet(path)


def consume_feed(
    stream_df: DataFrame,
    key: str,
    columns: Sequence[str],
    state: Outputs,
    batch_handler: Callable[[MicroBatch], None],
    interval: str | None = None,
) -> None:
    """Pass each micro-batch's `key` and `columns` to `batch_handler`, resuming from the checkpoint in `state`.

    Without `interval`, return once all available files have been processed. With a trigger interval such
    as "1 minute", keep polling for new files until the query is stopped.
    """
    spark = stream_df.sparkSession
    latest_batch = state.table("latest_batch")
    seen_keys = state.table("received_keys")
    records = stream_df.select(key, *columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cleaned_up(spark):
            batch_handler(
                ingest_batch(batch_df, key, latest_batch, seen_keys, batch_id + 1)
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = records.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.option(
        "checkpointLocation", storage.join(state.folder, "checkpoint")
    ).start().awaitTermination()
    if not seen_keys.exists():
        # No data has arrived yet. Process an empty batch to create the output tables with their schemas.
        process_batch(small_table(spark, [], records.schema), -1)


def ingest_batch(
    batch_df: DataFrame, key: str, latest_batch: Table, seen_keys: Table, version: int
) -> MicroBatch:
    """Write the deduplicated batch to `latest_batch` with an `is_new` flag, and append new keys to `seen_keys`."""
    deduplicated_df = batch_df.groupBy(*batch_df.columns).agg(
        count("*").alias("deliveries")
    )
    if seen_keys.exists():
        seen_df = find_seen_keys(batch_df, key, seen_keys).withColumn(
            "is_new", lit(False)
        )
        flagged_df = deduplicated_df.join(seen_df, key, "left").fillna(True, ["is_new"])
    else:
        flagged_df = deduplicated_df.withColumn("is_new", lit(True))
    batch = MicroBatch(latest_batch.replace(flagged_df, version), version)
    seen_keys.add(batch.new.select(key).sortWithinPartitions(key), version)
    if seen_keys.is_fragmented():
        seen_keys.compact()
    return batch


def find_seen_keys(batch_df: DataFrame, key: str, seen_keys: Table) -> DataFrame:
    """Read `seen_keys`, prefiltered by the batch's keys.

    Keys increase over time, so Parquet statistics let the scan skip most of the table. The filter uses several key
    ranges, since a single range would span the whole table as soon as one old record is redelivered.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return seen_keys.read().limit(0)
    bucket_width = (max_key - min_key) // KEY_RANGES + 1
    ranges = (
        batch_df.groupBy(expr(f"{key} DIV {bucket_width}"))
        .agg(F.min(key), F.max(key))
        .dropna()
        .collect()
    )
    range_predicate = " OR ".join(
        f"{key} BETWEEN {low} AND {high}" for _, low, high in ranges
    )
    return prefilter_by_keys(seen_keys.read().filter(range_predicate), batch_df, key)
