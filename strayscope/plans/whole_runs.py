"""Queries that run the end-to-end pipeline, from unscaled typed rows to outlier flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strayscope.functions.expressions import is_finite
from strayscope.functions.parsing import parse_json_number
from strayscope.jobs.resumable import cluster_and_flag
from strayscope.operators.cleaning import filter_finite
from strayscope.operators.detection import detect_outliers, vote_on_outliers
from strayscope.operators.per_group import detect_outliers_per_group
from strayscope.plans import sql_parts as sql
from strayscope.plans.inputs import WIDE_FEATURES
from strayscope.settings import XY
from strayscope.sources.tables import read_table
from strayscope.sources.workspace import materialize, new_scratch_path

CONSENSUS_RUNS = 5


def wide_outlier_detection(
    spark: SparkSession, data_dir: str, features: Sequence[str] = WIDE_FEATURES
) -> DataFrame:
    """Detect outliers in the wide points using the given numeric columns (all eight by default)."""
    flagged = detect_outliers(read_table(spark, data_dir, "wide_points"), features)
    return flagged.select("point_id", "cluster_id", "sq_dist", "outlier")


def event_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local outliers among events, using ``value`` and the JSON payload's ``k`` as features.

    The coordinates of valid events are materialized once to avoid re-parsing the JSON on every pass.
    """
    events = filter_finite(read_table(spark, data_dir, "events"), ["value"]).withColumn(
        "k", parse_json_number("props", "k")
    )
    # Drop invalid rows with explode, since a filter would re-parse the payload for each predicate.
    finite_k_expr = f"explode(IF({is_finite('k')}, array(k), NULL)) AS y"
    return detect_outliers(
        materialize(events.selectExpr("event_id", "double(value) AS x", finite_k_expr))
    )


def per_feed_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline independently for each feed, with a cluster count based on the feed's size."""
    return detect_outliers_per_group(
        read_table(spark, data_dir, "plane_points"), "feed_id", "point_id"
    )


def consensus_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlier votes across five randomly initialized runs, to separate stable outliers from spurious ones."""
    points = read_table(spark, data_dir, "plane_points").select("point_id", *XY)
    return vote_on_outliers(points, CONSENSUS_RUNS).drop(*XY)


def resumable_cluster_and_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the micro-cluster, macro-cluster and outlier flag of every plane point.

    Rerunning with the same ``output_dir`` resumes the job.
    """
    points = read_table(spark, data_dir, "plane_points").select("point_id", *XY)
    initial_centres = read_table(spark, data_dir, "start_centres")
    return cluster_and_flag(
        points, initial_centres, output_dir or new_scratch_path(spark, "run")
    )


CLUSTERED_AND_FLAGGED_SQL = sql.build_query(
    sql.PLANE_KMEANS_CTE,
    "labelled AS (SELECT point_id, x, y, nearest_id AS cluster_id FROM assigned)",
    sql.scored(),
    sql.LINKAGE_CTE,
    """SELECT point_id, plane.x, plane.y, cluster_id, macro_id, outlier
    FROM plane JOIN scored USING (point_id) JOIN macro USING (cluster_id)""",
)
