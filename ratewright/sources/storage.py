"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import posixpath
import re

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return posixpath.join(str(folder), *names)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of `path`, without the URI scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in `folder` matching the glob `pattern`, fetched in bulk to avoid a Py4J call per entry."""
    fs, hadoop_path = _get_fs_and_path(spark, join(escape_glob(folder), pattern))
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    listing = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("//\n")
        if paths
        else ""
    )
    return [posixpath.basename(path) for path in listing.split("//\n") if path]


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list relative file paths under `folder`, including hidden files that Spark's readers skip."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    files = fs.listFiles(hadoop_path, True)
    relative_paths = []
    root = absolute_path(spark, folder)
    while files.hasNext():
        relative_paths.append(
            posixpath.relpath(files.next().getPath().toUri().getPath(), root)
        )
    return relative_paths


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a text file, which may be compressed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        java_io = spark._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream
            )
        )
        return next(
            (line for line in iter(reader.readLine, None) if line.strip()), None
        )
    finally:
        stream.close()


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in `folder` matches the glob `pattern`."""
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    return bool(fs.globStatus(hadoop_path))


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only called for directories created by the running job."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to a temporary path and rename it, so readers never see a partial file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")
