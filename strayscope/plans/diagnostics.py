"""Queries that evaluate clustering quality or prepare data for plots."""

from pyspark.sql import DataFrame, SparkSession

from strayscope.functions.expressions import aggregate, mean
from strayscope.operators.centroids import centroids, relabel, with_sq_dist
from strayscope.operators.linkage import single_link
from strayscope.operators.lookup import lookup_join, materialise
from strayscope.operators.outliers import (
    distance_stats,
    find_misassigned,
    flag_outliers,
)
from strayscope.operators.plots import grid_counts, histogram, sample_for_plot
from strayscope.operators.quality import (
    compare_labellings,
    cluster_silhouettes,
    compare_linkage_cuts,
)
from strayscope.operators.scaling import compute_bounds_and_count
from strayscope.plans import inputs
from strayscope.plans import sql_parts as sql
from strayscope.settings import CLUSTER_KEYS, XY

HISTOGRAM_BINS = 100
SCATTER_GRID_SIDE = 20
MAP_GRID_SIDE = 100
SAMPLE_PER_CLUSTER = 50
MAX_GROUPS = 10

_CENTROIDS_CTE = f"{sql.LABELLED_CTE}, {sql.centroids()}"
_SCORED_CTE = f"{sql.LABELLED_CTE}, {sql.scored()}"


def macro_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, outlier count, centroid and bounding box of each of the five macro-clusters."""
    points = inputs.load_labelled_points(spark, data_dir)
    stats = distance_stats(points)
    mean_aggs = {f"{name}_mean": mean(name) for name in XY}
    range_aggs = {
        f"{name}_{func}": f"{func}({name})" for name in XY for func in ("min", "max")
    }
    count_aggs = {
        "n_clusters": "count(DISTINCT cluster_id)",
        "n_points": "count(*)",
        "n_outliers": "sum(outlier)",
    }
    merged = relabel(flag_outliers(points, stats=stats), single_link(stats))
    return aggregate(merged, ["macro_id"], count_aggs | mean_aggs | range_aggs)


MACRO_PROFILE_SQL = sql.build_query(
    _SCORED_CTE,
    sql.LINKAGE_CTE,
    """SELECT macro_id, count(DISTINCT cluster_id) AS n_clusters, count(*) AS n_points,
        sum(outlier)::BIGINT AS n_outliers, avg(x) AS x_mean, avg(y) AS y_mean,
        min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
    FROM scored JOIN macro USING (cluster_id) GROUP BY macro_id""",
)


def compare_macro_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sizes, separation and silhouette for dendrogram cuts of 2 to 10 groups, to choose a group count."""
    return compare_linkage_cuts(
        inputs.load_labelled_points(spark, data_dir), MAX_GROUPS
    )


CUT_COMPARISON_SQL = sql.build_query(
    _CENTROIDS_CTE,
    sql.LINKAGE_CTE,
    """members AS MATERIALIZED (
    SELECT point_id, x, y, n_groups, macro_id FROM labelled JOIN cuts USING (cluster_id)
    WHERE n_groups BETWEEN 2 AND 10)""",
    sql.silhouettes_cte("members", "n_groups", "macro_id"),
    """SELECT n_groups::INTEGER AS n_groups, min(n) AS min_points, max(n) AS max_points,
        (SELECT sq_dist FROM merges m WHERE m.n_groups = shapes.n_groups - 1) AS sq_gap,
        (SELECT avg(silhouette) FROM silhouettes s WHERE s.n_groups = shapes.n_groups) AS silhouette
    FROM shapes GROUP BY shapes.n_groups""",
)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for each micro-cluster and for the overall clustering."""
    return cluster_silhouettes(inputs.load_labelled_points(spark, data_dir))


SILHOUETTE_SQL = sql.build_query(
    sql.LABELLED_CTE,
    "members AS (SELECT *, 1 AS labelling FROM labelled)",
    sql.silhouettes_cte("members", "labelling", "cluster_id"),
    """SELECT cluster_id, count(*) AS n_points, avg(silhouette) AS silhouette,
        (SELECT avg(silhouette) FROM silhouettes) AS overall_silhouette
    FROM silhouettes GROUP BY cluster_id""",
)


def misassigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that are closer to another cluster's centroid than to their own."""
    misassigned = find_misassigned(inputs.load_labelled_points(spark, data_dir))
    return misassigned.select(
        "point_id", "cluster_id", "nearest_cluster_id", "own_sq_dist", "nearest_sq_dist"
    )


MISASSIGNED_SQL = sql.build_query(
    _SCORED_CTE,
    sql.nearest_centre_cte("matched", "distances", "centroids"),
    """SELECT point_id, cluster_id, nearest_id AS nearest_cluster_id, sq_dist AS own_sq_dist, nearest_sq_dist
    FROM matched WHERE nearest_sq_dist < sq_dist""",
)


def grouping_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contingency table and adjusted Rand index of single-linkage macro-clusters versus manual groups."""
    centres = materialise(centroids(inputs.load_labelled_points(spark, data_dir)))
    joined = lookup_join(
        relabel(centres, single_link(centres)),
        inputs.cluster_groups(spark, data_dir),
        CLUSTER_KEYS,
    )
    return compare_labellings(joined, "macro_id", "group_id")


AGREEMENT_SQL = sql.build_query(
    _CENTROIDS_CTE,
    sql.LINKAGE_CTE,
    """cells AS (
    SELECT macro_id, group_id, sum(n_points)::BIGINT AS n_points
    FROM centroids JOIN macro USING (cluster_id) JOIN cluster_groups USING (cluster_id)
    WHERE group_id IS NOT NULL GROUP BY ALL)""",
    """margins AS (
    SELECT grouping(macro_id, group_id) AS margin, sum(n_points) * (sum(n_points) - 1) / 2 AS n_pairs
    FROM cells GROUP BY CUBE (macro_id, group_id))""",
    """rand AS (
    SELECT sum(n_pairs) FILTER (margin = 1) AS a, sum(n_pairs) FILTER (margin = 2) AS b,
        a * b / nullif(sum(n_pairs) FILTER (margin = 3), 0) AS chance,
        coalesce((sum(n_pairs) FILTER (margin = 0) - chance) / nullif((a + b) / 2 - chance, 0), 1) AS adjusted
    FROM margins)""",
    "SELECT *, (SELECT adjusted FROM rand) AS adjusted_rand FROM cells",
)


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 100-bin histogram of squared point-to-centroid distances, for checking the outlier threshold."""
    points = inputs.load_labelled_points(spark, data_dir)
    return histogram(
        with_sq_dist(points, materialise(centroids(points))), "sq_dist", HISTOGRAM_BINS
    )


DISTANCE_HISTOGRAM_SQL = sql.build_query(
    _SCORED_CTE,
    f"""binned AS (
    SELECT {sql.bin_index("sq_dist", 100)} AS bin, min(sq_dist) OVER () AS low, max(sq_dist) OVER () - low AS span
    FROM distances)""",
    """SELECT bin, low + bin * span / 100 AS lo, low + (bin + 1) * span / 100 AS hi, count(*) AS n_points
    FROM binned GROUP BY ALL""",
)


def cluster_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each micro-cluster's points on a 20 by 20 grid, as a binned alternative to a scatter plot."""
    return grid_counts(
        inputs.load_labelled_points(spark, data_dir), "cluster_id", SCATTER_GRID_SIDE
    )


SCATTER_GRID_SQL = sql.build_query(
    sql.LABELLED_CTE,
    f"binned AS (SELECT {sql.bin_index('x', 20)} AS x_bin, {sql.bin_index('y', 20)} AS y_bin, * FROM labelled)",
    "SELECT x_bin, y_bin, cluster_id, count(*) AS n_points FROM binned GROUP BY ALL",
)


def outlier_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points and outliers per macro-cluster on a 100 by 100 grid, to visualise a full run."""
    points = inputs.load_labelled_points(spark, data_dir)
    corners_expr = (
        "array(struct(min(x) AS x, min(y) AS y), struct(max(x) AS x, max(y) AS y))"
    )
    centres = materialise(centroids(points, also={"corners": corners_expr}))
    bounds, _ = compute_bounds_and_count(centres.selectExpr("inline(corners)"))
    stats = distance_stats(points, centres=centres.drop("corners"))
    merged = relabel(flag_outliers(points, stats=stats), single_link(stats))
    return grid_counts(
        merged,
        "macro_id",
        MAP_GRID_SIDE,
        bounds=bounds,
        also={"n_outliers": "sum(outlier)"},
    )


OUTLIER_MAP_SQL = sql.build_query(
    _SCORED_CTE,
    sql.LINKAGE_CTE,
    f"binned AS (SELECT {sql.bin_index('x', 100)} AS x_bin, {sql.bin_index('y', 100)} AS y_bin, * FROM scored)",
    """SELECT x_bin, y_bin, macro_id, count(*) AS n_points, sum(outlier)::BIGINT AS n_outliers
    FROM binned JOIN macro USING (cluster_id) GROUP BY ALL""",
)


def scatter_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample for scatter plots, containing all outliers and 50 inliers per cluster."""
    sample = sample_for_plot(
        inputs.load_labelled_points(spark, data_dir), "point_id", SAMPLE_PER_CLUSTER
    )
    return sample.select(
        "cluster_id", "sample_no", "point_id", *XY, "outlier", "weight"
    )
