"""Queries that flag and explain outliers in points that are already clustered."""

import time

from pyspark.sql import DataFrame, SparkSession

from strayscope.jobs.delivery import write_result
from strayscope.operators import outliers
from strayscope.operators.centroids import merge_centroids, relabel
from strayscope.operators.linkage import single_link
from strayscope.operators.medians import flag_outliers_by_median
from strayscope.operators.ranking import get_latest_rows
from strayscope.operators.thresholds import sweep_thresholds, tune_threshold
from strayscope.operators.trimming import trim_outliers
from strayscope.operators.vectors import filter_finite_vectors, score_vectors
from strayscope.plans import inputs
from strayscope.plans import sql_parts as sql
from strayscope.settings import XY
from strayscope.sources.stored import StoredTable
from strayscope.sources.tables import read_table
from strayscope.sources.workspace import new_scratch_path

SWEPT_THRESHOLDS = tuple(range(1, 9))
TUNED_THRESHOLDS = tuple(half_steps / 2 for half_steps in range(2, 21))
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TOP_PER_CLUSTER = 10
TOP_FRACTION = 0.01
EMBEDDING_DIM = 64

_SCORED_CTE = f"{sql.LABELLED_CTE}, {sql.scored()}"


def flag_outliers_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every point, in original units, with its outlier flag. Reruns overwrite the table."""
    start_time = time.monotonic()
    bounds = inputs.load_stored_bounds(spark, data_dir)
    flagged = outliers.flag_outliers(
        inputs.load_labelled_points(spark, data_dir).select(
            "point_id", "cluster_id", *XY
        )
    )
    return write_result(
        bounds.unscale(flagged),
        StoredTable(spark, output_dir or new_scratch_path(spark, "flags")),
        start_time,
    ).rows


OUTLIER_FLAGS_SQL = sql.build_query(
    _SCORED_CTE,
    sql.BOUNDS_CTE,
    sql.unscaled_cte("restored", "scored"),
    "SELECT point_id, cluster_id, x, y, outlier FROM restored",
)


def cluster_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's squared-distance statistics, outlier threshold and outlier count."""
    return outliers.count_outliers(inputs.load_labelled_points(spark, data_dir))


DISTANCE_STATS_SQL = sql.build_query(
    _SCORED_CTE,
    """SELECT cluster_id, count(*) AS n_points, mean_sq_dist, std_sq_dist, sq_dist_limit,
        sum(outlier)::BIGINT AS n_outliers
    FROM scored GROUP BY ALL""",
)


def point_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the squared distance, cluster statistics and z-score that explain each point's outlier flag."""
    scored = outliers.score_outliers(inputs.load_labelled_points(spark, data_dir))
    return scored.select(
        "point_id", "cluster_id", "sq_dist", "mean_sq_dist", "std_sq_dist", "z_score"
    )


POINT_SCORES_SQL = sql.build_query(
    _SCORED_CTE,
    "SELECT point_id, cluster_id, sq_dist, mean_sq_dist, std_sq_dist, z_score FROM scored",
)


def top_outliers_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten points farthest from the centroid in each cluster, for manual review."""
    ranked = outliers.get_farthest_points(
        inputs.load_labelled_points(spark, data_dir), "point_id", TOP_PER_CLUSTER
    )
    return ranked.select("cluster_id", "point_rank", "point_id", "z_score", "outlier")


TOP_OUTLIERS_SQL = sql.build_query(
    _SCORED_CTE,
    """SELECT cluster_id,
        (row_number() OVER (PARTITION BY cluster_id ORDER BY sq_dist DESC, point_id))::INTEGER AS point_rank,
        point_id, z_score, (z_score > 5)::INTEGER AS outlier
    FROM scored WHERE std_sq_dist > 0 QUALIFY point_rank <= 10""",
)


def outlier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers at each threshold from 1 to 8 standard deviations."""
    sweep = sweep_thresholds(
        inputs.load_labelled_points(spark, data_dir), SWEPT_THRESHOLDS
    )
    return sweep.selectExpr(
        "int(n_stdev) AS n_stdev", "n_points", "n_outliers", "n_clusters_hit"
    )


THRESHOLD_SWEEP_SQL = sql.build_query(
    _SCORED_CTE,
    """tested AS (
    SELECT n_stdev, cluster_id, std_sq_dist > 0 AND sq_dist > mean_sq_dist + n_stdev * std_sq_dist AS is_flagged
    FROM range(1, 9) thresholds(n_stdev) LEFT JOIN scored ON true)""",
    """SELECT n_stdev::INTEGER AS n_stdev, count(cluster_id) AS n_points, count(*) FILTER (is_flagged) AS n_outliers,
        count(DISTINCT cluster_id) FILTER (is_flagged) AS n_clusters_hit
    FROM tested GROUP BY ALL""",
)


def tune_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds of 1 to 10 standard deviations against the latest manual labels and mark the best by F1."""
    labelled_reviews = (
        read_table(spark, data_dir, "point_reviews")
        .where("is_anomaly IS NOT NULL")
        .drop("remark")
    )
    latest_reviews = get_latest_rows(
        labelled_reviews, ["reviewed_at", "review_id"], ["point_id"]
    )
    scored = outliers.score_outliers(inputs.load_labelled_points(spark, data_dir))
    return tune_threshold(scored.join(latest_reviews, "point_id"), TUNED_THRESHOLDS)


THRESHOLD_F1_SQL = sql.build_query(
    _SCORED_CTE,
    """verdicts AS (
    SELECT point_id, is_anomaly FROM point_reviews WHERE is_anomaly IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY reviewed_at DESC, review_id DESC) = 1)""",
    """outcomes AS (
    SELECT halves / 2 AS n_stdev,
        count(*) FILTER (z_score > halves / 2 AND is_anomaly) AS true_pos,
        count(*) FILTER (z_score > halves / 2 AND NOT is_anomaly) AS false_pos,
        count(*) FILTER (z_score <= halves / 2 AND is_anomaly) AS false_neg,
        if(true_pos = 0, 0, 2 * true_pos / (2 * true_pos + false_pos + false_neg)) AS f1
    FROM range(2, 21) thresholds(halves) LEFT JOIN (FROM scored JOIN verdicts USING (point_id)) ON true
    GROUP BY halves)""",
    "SELECT *, row_number() OVER (ORDER BY f1 DESC, n_stdev DESC) = 1 AS chosen FROM outcomes",
)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's median and upper quantiles of squared distance, to check its outlier threshold."""
    return outliers.distance_quantiles(
        inputs.load_labelled_points(spark, data_dir), QUANTILES
    )


def approx_top_share_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag roughly the top 1% of points by z-score, for when the target outlier rate is known but no threshold is."""
    flagged = outliers.flag_top_fraction(
        inputs.load_labelled_points(spark, data_dir), TOP_FRACTION
    )
    return flagged.select("point_id", "cluster_id", "z_score", "cutoff", "outlier")


def micro_macro_outlier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that are outliers in their micro-cluster, their macro-cluster or both."""
    points = inputs.load_labelled_points(spark, data_dir)
    micro_stats = outliers.distance_stats(points)
    micro_to_macro = single_link(micro_stats)
    relabelled = relabel(points, micro_to_macro)
    macro_keys = ["macro_id"]
    macro_centres = merge_centroids(relabel(micro_stats, micro_to_macro), macro_keys)
    macro_stats = outliers.distance_stats(
        relabelled, by=macro_keys, centres=macro_centres
    )
    flagged = outliers.flag_outliers(
        relabelled, stats=micro_stats, name="micro_outlier"
    )
    flagged = outliers.flag_outliers(
        flagged, by=macro_keys, stats=macro_stats, name="macro_outlier"
    )
    return flagged.where("micro_outlier = 1 OR macro_outlier = 1").drop(*XY)


MICRO_AND_MACRO_OUTLIERS_SQL = sql.build_query(
    _SCORED_CTE,
    sql.LINKAGE_CTE,
    """merged AS (
    SELECT point_id, x, y, cluster_id, macro_id, outlier AS micro_outlier FROM scored JOIN macro USING (cluster_id))""",
    sql.scored("merged", "macro_", "macro_id"),
    """SELECT point_id, cluster_id, macro_id, micro_outlier, outlier AS macro_outlier
    FROM macro_scored WHERE micro_outlier = 1 OR outlier = 1""",
)


def small_cluster_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore points against the nearest large cluster when their own cluster is too small to detect outliers."""
    rescored = outliers.rescore_small_clusters(
        inputs.load_labelled_points(spark, data_dir)
    )
    return rescored.select(
        "point_id", "cluster_id", "host_cluster_id", "sq_dist", "outlier"
    )


RESCORED_POINTS_SQL = sql.build_query(
    _SCORED_CTE,
    "hosts AS (SELECT * FROM centroids WHERE n_points >= 27)",
    "guests AS (SELECT * FROM labelled ANTI JOIN hosts USING (cluster_id))",
    sql.nearest_centre_cte("matched", "guests", "hosts"),
    """SELECT point_id, m.cluster_id, nearest_id AS host_cluster_id, nearest_sq_dist AS sq_dist,
        coalesce(nearest_sq_dist > sq_dist_limit, false)::INTEGER AS outlier
    FROM matched m LEFT JOIN stats s ON s.cluster_id = nearest_id""",
)


def robust_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers using exact medians, which are robust to a few extreme points."""
    return flag_outliers_by_median(inputs.load_labelled_points(spark, data_dir)).drop(
        *XY
    )


MEDIAN_FLAGS_SQL = sql.build_query(
    sql.LABELLED_CTE,
    "middles AS (SELECT cluster_id, median(x) AS x, median(y) AS y FROM labelled GROUP BY ALL)",
    f"""distances AS (
    SELECT point_id, cluster_id, {sql.sq_dist("p", "c")} AS sq_dist,
        median(sq_dist) OVER (PARTITION BY cluster_id) AS m
    FROM labelled p JOIN middles c USING (cluster_id))""",
    "spreads AS (SELECT *, 1.4826 * median(abs(sq_dist - m)) OVER (PARTITION BY cluster_id) AS s FROM distances)",
    "SELECT point_id, cluster_id, sq_dist, (s > 1e-9 * m AND sq_dist > m + 5 * s)::INTEGER AS outlier FROM spreads",
)


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimming iteration that removed each point, or null if the point was retained."""
    return trim_outliers(inputs.load_labelled_points(spark, data_dir)).drop(*XY)


def vector_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores for 64-dimensional embeddings, treating each label as a cluster."""
    labelled = read_table(spark, data_dir, "embeddings").where("label IS NOT NULL")
    scored = score_vectors(
        filter_finite_vectors(labelled, "embedding", EMBEDDING_DIM),
        "embedding",
        ["label"],
    )
    return scored.select("vec_id", "label", "sq_dist", "z_score", "outlier")


VECTOR_SCORES_SQL = sql.build_query(
    """cells AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS v FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64)""",
    """unit AS (
    SELECT * REPLACE (coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0.5) AS v)
    FROM cells WINDOW w AS (PARTITION BY axis))""",
    "gaps AS (SELECT *, v - avg(v) OVER (PARTITION BY label, axis) AS gap FROM unit)",
    """distances AS (
    SELECT vec_id, label, sum(gap * gap) AS sq_dist,
        avg(sq_dist) OVER (PARTITION BY label) AS m, stddev_pop(sq_dist) OVER (PARTITION BY label) AS s
    FROM gaps GROUP BY vec_id, label)""",
    """SELECT vec_id, label, sq_dist, if(s > 1e-9 * m, (sq_dist - m) / s, 0) AS z_score,
        (z_score > 5)::INTEGER AS outlier
    FROM distances""",
)
