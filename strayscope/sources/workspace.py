"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from strayscope.session import defaults, is_local
from strayscope.sources.files import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory.

    If neither is set, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strayscope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/strayscope/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the checkpoint directory and read them back to freeze their values and truncate lineage."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for iterative algorithms. Its scratch directory is deleted on exit."""
    scratch_dir = new_scratch_path(spark, "rounds")
    counter = count()
    try:
        yield lambda rows: _write_and_reload(rows, f"{scratch_dir}/{next(counter)}")
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lineage is kept, so lost partitions can be recomputed.

    A DataFrame that the caller has already cached is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    # Let AQE coalesce small shuffle partitions. Otherwise every pass schedules a task for each of them.
    with defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
