"""Line-based reader for branch office CSV files.

Spark's CSV reader expects the same header in all files and does not report line numbers for malformed
records. This reader parses each file's own header and tracks the file name and line number of every
line, so that bad records can be quarantined and traced to their source.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    try_element_at,
    url_decode,
)

from ratewright.errors import MissingSourceError
from ratewright.functions.parsing import split_csv_line, nullify_missing_markers
from ratewright.sources import storage
from ratewright.sources.scratch import materialize, small_table

# Lines are repartitioned in chunks of this size so that a large file is parsed by multiple tasks.
LINES_PER_CHUNK = 256

_HIDDEN_FILE = re.compile(r"(^|/)[_.][^/]*$|\._COPYING_$")


@dataclass(frozen=True)
class Delivery:
    """A batch of branch office CSV files.

    `files` has one row per file, with file_name and header.
    `to_lines` expands those rows to one row per line, adding line_no and raw_line.
    `hidden` lists the files that cannot be loaded: Spark skips names that start with an underscore or a dot.
    """

    files: DataFrame
    to_lines: Callable[[DataFrame], DataFrame]
    hidden: Sequence[str] = ()

    @classmethod
    def from_texts(cls, files: DataFrame) -> "Delivery":
        """Create a delivery from a DataFrame with one row per file: `file_name` and the full `file_text`."""
        header = regexp_extract("file_text", r"\A([^\n]*?)(?:\r?\n|\z)", 1)
        return cls(files.withColumn("header", header), _split_into_lines)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Delivery":
        """Read `folder` recursively, using relative paths as file names. Large files are read in splits."""
        if not storage.is_folder(spark, folder):
            raise MissingSourceError(f"No folder of CSV files at {folder}.")
        file_names = storage.list_files(spark, folder)
        hidden = sorted(name for name in file_names if _HIDDEN_FILE.search(name))
        file_names = sorted(set(file_names) - set(hidden))
        files = small_table(spark, zip(file_names), "file_name string")
        if not file_names:
            return replace(
                cls.from_texts(files.withColumn("file_text", lit(""))), hidden=hidden
            )
        paths = [storage.escape_glob(storage.join(folder, name)) for name in file_names]
        raw_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(paths)
        lines = materialize(
            raw_df.select(
                _relative_name(storage.absolute_path(spark, folder)).alias("file_name"),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("counter"),
                regexp_replace("value", r"\r\z", "").alias("raw_line"),
            )
        )
        splits = lines.groupBy("file_name", "split").agg(
            F.min("counter").alias("first"), count("*").alias("size")
        )
        line_offset = F.sum("size").over(
            Window.partitionBy("file_name").orderBy("split")
        ) - col("size")
        numbered_lines = lines.join(
            splits.withColumn("earlier", line_offset), ["file_name", "split"]
        ).selectExpr(
            "file_name",
            "CAST(counter - first + earlier + 1 AS INT) AS line_no",
            "raw_line",
        )
        headers = numbered_lines.filter("line_no = 1").selectExpr(
            "file_name", "raw_line AS header"
        )
        files_with_headers = files.join(headers, "file_name", "left").fillna("")
        return cls(
            files_with_headers,
            lambda selected_files: numbered_lines.join(selected_files, "file_name"),
            hidden,
        )

    def layouts(self, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return each file's field count (`width`) and the 1-based position of each requested column (`at_<column>`).

        A column resolves to the first of its `aliases` present in the header. Its position is null if none match.
        """

        def build_position_expr(column: str) -> str:
            candidates = ", ".join(
                f"nullif(array_position(titles, '{alias}'), 0)"
                for alias in aliases[column]
            )
            return f"CAST(coalesce({candidates}) AS INT) AS at_{column}"

        parsed_headers = self.files.withColumn("titles", split_csv_line(col("header")))
        return parsed_headers.selectExpr(
            "*", "array_size(titles) AS width", *map(build_position_expr, aliases)
        )

    def fields(
        self, aliases: Mapping[str, Sequence[str]], required: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the requested columns of each line as strings; `fits_header` flags lines with the right field count.

        Files missing a `required` column are skipped.
        """
        layouts = self.layouts(aliases)
        for column in required:
            layouts = layouts.filter(f"at_{column} IS NOT NULL")
        lines = self.to_lines(layouts).filter("line_no > 1 AND raw_line != ''")
        lines = lines.withColumn("fields", split_csv_line(col("raw_line")))
        values = [
            nullify_missing_markers(try_element_at("fields", f"at_{name}")).alias(name)
            for name in aliases
        ]
        fits_header = expr("coalesce(array_size(fields) = width, false) AS fits_header")
        return lines.select("file_name", "line_no", "raw_line", fits_header, *values)


def _split_into_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "*", posexplode(split("file_text", r"\r?\n")).alias("index", "raw_line")
    ).drop("file_text")
    numbered_lines = lines.withColumn("line_no", expr("index + 1"))
    return numbered_lines.repartition(
        "file_name", expr(f"line_no DIV {LINES_PER_CHUNK}")
    )


def _relative_name(folder_path: str) -> Column:
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(folder_path.rstrip("/")) + 2))
