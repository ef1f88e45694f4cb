"""Shared loaders that read the input tables and filter out invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from strayscope.jobs.model import OutlierModel
from strayscope.operators.cleaning import filter_finite
from strayscope.operators.nearest import Centres
from strayscope.operators.scaling import Bounds, fit_bounds
from strayscope.sources.tables import read_table

WIDE_FEATURES = tuple(f"f{i}" for i in range(1, 9))


def load_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clustered points that have finite coordinates and a non-null ``cluster_id``."""
    return filter_finite(read_table(spark, data_dir, "clustered_points")).where(
        "cluster_id IS NOT NULL"
    )


def plane_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite(read_table(spark, data_dir, "plane_points"))


def load_scaled_plane_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Bounds]:
    """Return the min-max scaled plane points and their fitted bounds. Requires at least one valid point."""
    points = plane_points(spark, data_dir)
    bounds = fit_bounds(points)
    return bounds.scale(points), bounds


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated arrivals with finite coordinates. Each task drops its duplicates before the shuffle."""
    return filter_finite(read_table(spark, data_dir, "point_arrivals")).dropDuplicates(
        ["arrival_id"]
    )


def load_stored_bounds(spark: SparkSession, data_dir: str) -> Bounds:
    return Bounds.from_table(read_table(spark, data_dir, "scale_bounds"))


def start_centres(spark: SparkSession, data_dir: str, bounds: Bounds) -> Centres:
    return Centres.from_table(
        bounds.scale(filter_finite(read_table(spark, data_dir, "start_centres"))),
        "centre_id",
    )


def cluster_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained cluster-to-group mapping, excluding rows with a null ``group_id``."""
    return read_table(spark, data_dir, "cluster_groups").where("group_id IS NOT NULL")


def load_existing_model(spark: SparkSession, data_dir: str) -> OutlierModel:
    """Build an outlier model from the clustered points and their stored bounds."""
    return OutlierModel.from_clusters(
        load_labelled_points(spark, data_dir), load_stored_bounds(spark, data_dir)
    )
