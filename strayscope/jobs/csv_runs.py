"""Outlier detection and clustering jobs for directories of raw CSV points."""

import time
from contextlib import AbstractContextManager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from strayscope.jobs.delivery import Delivery, write_result
from strayscope.operators.cleaning import coerce_numeric
from strayscope.operators.detection import Merger, detect_outliers, find_shapes
from strayscope.operators.kmeans import FULL_FIT, StoppingCriteria
from strayscope.operators.linkage import single_link
from strayscope.settings import N_MACRO_CLUSTERS, N_MICRO_CLUSTERS, N_STDEV, SEED, XY
from strayscope.sources.csv_files import read_csv_text
from strayscope.sources.stored import StoredTable
from strayscope.sources.workspace import cached


def detect_csv_outliers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    k: int = N_MICRO_CLUSTERS,
    n_stdev: float = N_STDEV,
    seed: int = SEED,
    file_format: str = "parquet",
    stop: StoppingCriteria = FULL_FIT,
) -> Delivery:
    """Write each CSV point, in its original units, with its cluster and outlier flag to ``<output_dir>/points``."""
    start_time = time.monotonic()
    with _read_parsed_csv(spark, input_dir) as parsed_df:
        flagged_df = detect_outliers(parsed_df, XY, k, n_stdev, seed, stop).drop(
            "sq_dist"
        )
        return write_result(
            flagged_df,
            StoredTable(spark, f"{output_dir}/points", file_format),
            start_time,
        )


def cluster_csv_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    k: int = N_MICRO_CLUSTERS,
    n_groups: int = N_MACRO_CLUSTERS,
    merge: Merger = single_link,
    seed: int = SEED,
    file_format: str = "parquet",
    stop: StoppingCriteria = FULL_FIT,
) -> Delivery:
    """Write the ``points`` (with micro- and macro-cluster labels) and ``centroids`` tables to ``output_dir``."""
    start_time = time.monotonic()
    with _read_parsed_csv(spark, input_dir) as parsed_df:
        points_df, centroids_df = find_shapes(
            parsed_df, XY, k, n_groups, merge, seed, stop
        )
        StoredTable(spark, f"{output_dir}/centroids", file_format).replace(centroids_df)
        return write_result(
            points_df,
            StoredTable(spark, f"{output_dir}/points", file_format),
            start_time,
        )


def _read_parsed_csv(
    spark: SparkSession, input_dir: str
) -> AbstractContextManager[DataFrame]:
    """Parse the CSV files to numeric columns once, caching on disk to leave memory for the k-means blocks."""
    return cached(
        coerce_numeric(read_csv_text(spark, input_dir).toDF(*XY)),
        StorageLevel.DISK_ONLY,
    )
