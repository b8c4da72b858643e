"""Hadoop FileSystem helpers that work with any storage Spark supports. None of them delete files."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the first path component below ``folder`` for each match of the glob ``pattern``, sorted."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted(path.split("/")[-1 - pattern.count("/")] for path in paths)


def write_text_atomic(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a manifest or a config file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
