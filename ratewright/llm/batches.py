"""Apply Python functions to Arrow batches in size-limited chunks, regardless of a batch's total text size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for a chunk's working arrays to roughly fit in the CPU cache.
MAX_CHUNK_BYTES = 2**19


def chunk_by_size(
    sizes: Sequence[int], limit: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[..., list], result_type: str, limit: int = MAX_CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which takes one list per column and returns a list of `result_type` values.

    The first column holds the text and determines chunk sizes. Its nulls are passed to `func` as empty strings.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = pc.fill_null(columns[0], ""), *columns[1:]
        results = [pa.array([], arrow_type)]
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), limit):
            args = [column[chunk].to_pylist() for column in (texts, *other_columns)]
            results.append(pa.array(func(*args), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, spark_type)
