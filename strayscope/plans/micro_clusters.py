"""Queries that group points into micro-clusters."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strayscope.operators.bisecting import bisect_points
from strayscope.operators.kmeans import UNTIL_CONVERGED, fit_kmeans, lloyd_steps, refit
from strayscope.operators.lookup import create_local_df
from strayscope.operators.mllib import cluster_with_mllib
from strayscope.operators.nearest import assign_clusters
from strayscope.operators.quality import compare_cluster_counts
from strayscope.operators.sampling import cluster_by_sample, select_initial_centres
from strayscope.plans import inputs
from strayscope.plans import sql_parts as sql
from strayscope.settings import N_MICRO_CLUSTERS, XY
from strayscope.sources.stored import StoredTable
from strayscope.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

CANDIDATE_COUNTS = (25, 50, 100, 150, 200)

_CENTRE_SHIFT_EPSILON = 1e-12


def kmeans_micro_clusters(
    spark: SparkSession, data_dir: str, k: int = N_MICRO_CLUSTERS
) -> DataFrame:
    """Assign the scaled plane points to ``k`` micro-clusters, running k-means to convergence or for 20 iterations."""
    points, _ = inputs.load_scaled_plane_points(spark, data_dir)
    return assign_clusters(
        points.select("point_id", *XY),
        fit_kmeans(points, k=k, stop=UNTIL_CONVERGED).means,
    )


def mllib_micro_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the scaled plane points with MLlib k-means, as a baseline for clustering cost and runtime."""
    points, _ = inputs.load_scaled_plane_points(spark, data_dir)
    return cluster_with_mllib(points.select("point_id", *XY))[0]


def kmeans_from_start_centres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means from the stored initial centres, so that labels are deterministic.

    The fitted model is saved to the ``centres`` (scaled) and ``bounds`` tables.
    """
    points, bounds = inputs.load_scaled_plane_points(spark, data_dir)
    centres = refit(points, inputs.start_centres(spark, data_dir, bounds))
    output_dir = output_dir or new_scratch_path(spark, "kmeans")
    StoredTable(spark, f"{output_dir}/bounds").replace(bounds.to_table(spark))
    StoredTable(spark, f"{output_dir}/centres").replace(
        centres.to_table(spark, "centre_id")
    )
    return assign_clusters(points, centres, distance="sq_dist").select(
        "point_id", "cluster_id", "sq_dist"
    )


KMEANS_LABELS_SQL = sql.build_query(
    sql.PLANE_KMEANS_CTE,
    "SELECT point_id, nearest_id AS cluster_id, nearest_sq_dist AS sq_dist FROM assigned",
)


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration k-means metrics, to check whether 20 iterations are enough to converge.

    The metrics are cost, number of changed labels, number of empty clusters and maximum centre shift.
    """
    points, bounds = inputs.load_scaled_plane_points(spark, data_dir)
    steps = list(
        lloyd_steps(
            points, inputs.start_centres(spark, data_dir, bounds), count_changes=True
        )
    )
    return create_local_df(
        spark,
        {
            "round_no": pa.array([step.number for step in steps], pa.int32()),
            "cost": [step.costs.sum() for step in steps],
            "n_changed": [step.n_changed for step in steps],
            "n_empty": [np.count_nonzero(step.counts == 0) for step in steps],
            "max_move": [
                step.max_move if step.max_move >= _CENTRE_SHIFT_EPSILON else 0.0
                for step in steps
            ],
        },
    )


KMEANS_TRACE_SQL = sql.build_query(
    sql.PLANE_KMEANS_CTE,
    "given_0 AS (SELECT point_id, NULL::BIGINT AS nearest_id FROM points)",
    " UNION ALL ".join(f"""SELECT {step} AS round_no, sum(now.nearest_sq_dist) AS cost,
        count(*) FILTER (now.nearest_id IS DISTINCT FROM earlier.nearest_id) AS n_changed,
        (SELECT count(*) FROM centres_0) - count(DISTINCT now.nearest_id) AS n_empty,
        (SELECT if(max_move < 1e-12, 0, max_move) FROM moves_{step}) AS max_move
    FROM given_{step} now JOIN given_{step - 1} earlier USING (point_id)
    HAVING (SELECT goes_on FROM moves_{step - 1})""" for step in range(1, 21)),
)


def sampled_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 150 centres on a 10% random sample to reduce runtime, then assign every point to its nearest centre."""
    labelled, n_sampled = cluster_by_sample(
        inputs.plane_points(spark, data_dir), "point_id"
    )
    log.info("fitted k-means to a sample of %d points", n_sampled)
    return labelled.select("point_id", "cluster_id")


def spread_start_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 150 well-separated points as initial centres that cover every region of the data."""
    return select_initial_centres(inputs.plane_points(spark, data_dir), "point_id")


def bisecting_point_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect the points into 150 clusters, with a tree path that identifies each cluster's ancestors."""
    points, _ = inputs.load_scaled_plane_points(spark, data_dir)
    return bisect_points(points).select("point_id", "cluster_id", "tree_path")


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost and silhouette score for five values of k, and mark the k with the best score."""
    points, _ = inputs.load_scaled_plane_points(spark, data_dir)
    return compare_cluster_counts(points, CANDIDATE_COUNTS)
