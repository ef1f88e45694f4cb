"""Queries that summarise micro-clusters and merge them into larger groups."""

import logging

from pyspark.sql import DataFrame, SparkSession

from strayscope.functions.expressions import aggregate, bin_index, with_columns
from strayscope.operators import linkage
from strayscope.operators.bisecting import bisect_centroids
from strayscope.operators.centroids import centroids, relabel
from strayscope.operators.cleaning import filter_finite
from strayscope.operators.gaps import distance_matrix, rank_group_gaps
from strayscope.operators.graph import EDGE_ORDER
from strayscope.operators.lookup import lookup_join, materialise
from strayscope.operators.proximity import label_connected_points
from strayscope.operators.scaling import normalize
from strayscope.operators.spanning_tree import spanning_tree
from strayscope.plans import inputs
from strayscope.plans import sql_parts as sql
from strayscope.settings import CLUSTER_KEYS, N_MACRO_CLUSTERS, XY
from strayscope.sources.stored import StoredTable
from strayscope.sources.tables import read_table
from strayscope.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

FINE_GRID_SIDE = 500
LINK_SQ_DIST = 0.0001

_CENTROIDS_CTE = f"{sql.LABELLED_CTE}, {sql.centroids()}"


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and centroid of each micro-cluster."""
    return centroids(inputs.load_labelled_points(spark, data_dir)).toDF(
        "cluster_id", "n_points", *XY
    )


CENTROIDS_SQL = sql.build_query(_CENTROIDS_CTE, "SELECT * FROM centroids")


def centroid_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise squared distances between micro-cluster centroids, one row per pair."""
    return distance_matrix(centroids(inputs.load_labelled_points(spark, data_dir)))


CENTROID_DISTANCES_SQL = sql.build_query(
    _CENTROIDS_CTE,
    f"""SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, {sql.sq_dist("a", "b")} AS sq_dist
    FROM centroids a JOIN centroids b ON a.cluster_id < b.cluster_id""",
)


def closest_cluster_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two micro-clusters with the closest centroids, which agglomerative clustering would merge first."""
    tree = spanning_tree(centroids(inputs.load_labelled_points(spark, data_dir)))
    return (
        tree.orderBy(*EDGE_ORDER)
        .limit(1)
        .selectExpr("a AS cluster_a", "b AS cluster_b", "sq_dist")
    )


CLOSEST_CLUSTERS_SQL = (
    f"{CENTROID_DISTANCES_SQL} ORDER BY sq_dist, cluster_a, cluster_b LIMIT 1"
)


def closest_group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pairs of manually assigned groups by their closest member centroids, to show which would merge next."""
    centres = centroids(inputs.load_labelled_points(spark, data_dir))
    return rank_group_gaps(
        lookup_join(centres, inputs.cluster_groups(spark, data_dir), CLUSTER_KEYS)
    )


CLOSEST_GROUPS_SQL = sql.build_query(
    _CENTROIDS_CTE,
    "grouped AS (SELECT * FROM centroids JOIN cluster_groups USING (cluster_id))",
    f"""links AS (
    SELECT a.group_id AS group_a, b.group_id AS group_b, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
        {sql.sq_dist("a", "b")} AS sq_dist
    FROM grouped a JOIN grouped b ON a.group_id < b.group_id
    QUALIFY row_number() OVER (PARTITION BY group_a, group_b ORDER BY sq_dist, cluster_a, cluster_b) = 1)""",
    "SELECT *, (row_number() OVER (ORDER BY sq_dist, group_a, group_b))::INTEGER AS pair_rank FROM links",
)


def relabel_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each clustered point to its manually assigned group. Writes unmapped clusters to the ``ungrouped`` table."""
    points = read_table(spark, data_dir, "clustered_points")
    groups = materialise(inputs.cluster_groups(spark, data_dir))
    cluster_sizes = aggregate(
        points.where("cluster_id IS NOT NULL"), CLUSTER_KEYS, {"n_points": "count(*)"}
    )
    ungrouped = materialise(
        lookup_join(cluster_sizes, groups, CLUSTER_KEYS, "left_anti")
    )
    report = StoredTable(
        spark, f"{output_dir or new_scratch_path(spark, 'relabel')}/ungrouped"
    )
    report.replace(ungrouped)
    if not ungrouped.isEmpty():
        log.warning(
            "some clusters have points but no group; they are listed in %s", report.path
        )
    return relabel(points, groups)


POINT_GROUPS_SQL = "SELECT p.*, group_id FROM clustered_points p LEFT JOIN cluster_groups USING (cluster_id)"


def single_link_merge(
    spark: SparkSession, data_dir: str, n_groups: int = N_MACRO_CLUSTERS
) -> DataFrame:
    """Assign each point to a macro-cluster of arbitrary shape by merging micro-clusters with single linkage."""
    return linkage.merge_clusters(
        inputs.load_labelled_points(spark, data_dir), n_groups
    )


MACRO_LABELS_SQL = sql.build_query(
    _CENTROIDS_CTE,
    sql.LINKAGE_CTE,
    "SELECT * FROM labelled JOIN macro USING (cluster_id)",
)


def linkage_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full single-linkage dendrogram as a list of merges, which can be cut at any number of groups."""
    return linkage.merge_history(
        centroids(inputs.load_labelled_points(spark, data_dir))
    )


MERGE_HISTORY_SQL = sql.build_query(
    _CENTROIDS_CTE,
    sql.LINKAGE_CTE,
    """SELECT ((SELECT count(*) FROM slots) - m.n_groups)::INTEGER AS merge_no,
        a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, m.sq_dist,
        count(*) AS n_clusters, sum(member.n_points)::BIGINT AS n_points
    FROM merges m JOIN cuts a ON a.n_groups = m.n_groups AND a.slot = m.slot_a JOIN slots b ON b.slot = m.slot_b
    JOIN cuts member ON member.n_groups = m.n_groups AND member.macro_id = a.macro_id
    GROUP BY m.n_groups, a.cluster_id, b.cluster_id, m.sq_dist""",
)


def bisecting_reduce(
    spark: SparkSession, data_dir: str, n_groups: int = N_MACRO_CLUSTERS
) -> DataFrame:
    """Split the micro-cluster centroids into ``n_groups`` convex groups by top-down bisection."""
    centres = materialise(
        centroids(inputs.load_labelled_points(spark, data_dir)).drop("n_points")
    )
    return relabel(centres.toDF("cluster_id", *XY), bisect_centroids(centres, n_groups))


def fine_grid_single_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the non-empty cells of a 500 by 500 grid into five groups, for shapes that 150 centres cannot resolve."""
    points, _ = normalize(inputs.plane_points(spark, data_dir))
    x_bin, y_bin = (bin_index(name, 0, 1, FINE_GRID_SIDE) for name in XY)
    cells = materialize(
        centroids(
            with_columns(
                points, {"cluster_id": f"{FINE_GRID_SIDE} * {x_bin} + {y_bin}"}
            )
        )
    )
    return relabel(cells.select("cluster_id", "n_points"), linkage.single_link(cells))


def point_linkage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components and isolated points by linking points within 0.01, without using micro-clusters."""
    points = filter_finite(read_table(spark, data_dir, "clustered_points"))
    return label_connected_points(points, "point_id", LINK_SQ_DIST).select(
        "point_id", "component_id", "n_points"
    )
