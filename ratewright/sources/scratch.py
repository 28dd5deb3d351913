"""Materialized intermediate results that survive executor loss.

They are written under the shared ``spark.checkpoint.dir`` directory. A returned DataFrame may still
depend on them, so, like Spark's own checkpoints, they are retained unless the caller uses `cleaned_up`.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.errors import SettingsError
from ratewright.sources import storage

_folder_lock = threading.Lock()

# Scratch paths allocated inside the current `cleaned_up` block.
_owned_folders: ContextVar[list[str]] = ContextVar("own_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewright-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    path = storage.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    _owned_folders.get([]).append(path)
    return path


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in the block. Save or collect results before it exits."""
    scratch_paths = []
    token = _owned_folders.set(scratch_paths)
    try:
        yield
    finally:
        _owned_folders.reset(token)
        for path in scratch_paths:
            storage.remove(spark, path)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once when reused."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of labels or coefficients, with size statistics available to the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
