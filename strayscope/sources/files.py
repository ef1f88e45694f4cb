"""Utilities for listing, ordering and sizing files on any Spark-compatible file system."""

import os
import re
from collections.abc import Sequence
from math import ceil

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

_MIN_ROWS_PER_FILE = 50_000


def plan_file_layout(df: DataFrame, n_batches: int = 1) -> tuple[int, int]:
    """Return the file count and rows per file that keep all cores busy when reading in ``n_batches`` batches."""
    n_rows = max(df.count(), 1)
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(df.rdd.getNumPartitions() / n_batches),
    )
    n_files = n_batches * min(n_tasks, ceil(n_rows / n_batches / _MIN_ROWS_PER_FILE))
    return n_files, ceil(n_rows / n_files)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so that every executor and library resolves it identically."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def set_sequential_mtimes(
    spark: SparkSession, paths: Sequence[str], start_epoch_seconds: int
) -> None:
    """Set modification times one second apart to control the order in which a file stream reads the files."""
    for index, path in enumerate(paths):
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        mtime_ms = (start_epoch_seconds + index) * 1000
        fs.setTimes(hadoop_path, mtime_ms, -1)
        if (
            index == 0
            and fs.getFileStatus(hadoop_path).getModificationTime() != mtime_ms
        ):
            raise OSError(
                f"cannot order files for a stream: the store of {path} does not keep modification times"
            )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a local path or a ``qualify_path`` result, for use inside tasks."""
    if uri_match := re.fullmatch(r"(\w+:(?://[^/]*)?)(/.*)", path):
        fs, root = FileSystem.from_uri(f"{uri_match[1]}/")
        return fs, root.rstrip("/") + uri_match[2]
    return LocalFileSystem(), os.path.abspath(path)
