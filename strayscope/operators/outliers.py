"""Outlier detection based on each point's distance to its cluster centroid.

A point is an outlier if its squared distance to the centroid exceeds the cluster's mean squared
distance by more than ``n_stdev`` population standard deviations. The test takes three scans
(centroids, statistics, flags) and shuffles only per-task partial aggregates, never points.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from strayscope.functions.expressions import (
    aggregate,
    double,
    quote,
    quoted,
    with_columns,
)
from strayscope.kernels.means import SPREAD_EPSILON
from strayscope.operators.centroids import centre_columns, centroids, with_sq_dist
from strayscope.operators.lookup import lookup_join, materialise
from strayscope.operators.nearest import with_nearest_centroid
from strayscope.operators.ranking import get_top_n_rows
from strayscope.settings import CLUSTER_KEYS, N_STDEV, XY

# Per-cluster aggregates of ``sq_dist``. A standard deviation within rounding error is treated as 0.
DISTANCE_STATS_AGGS = {
    "mean_sq_dist": "avg(sq_dist)",
    "std_sq_dist": f"IF(stddev_pop(sq_dist) > {double(SPREAD_EPSILON)} * avg(sq_dist), stddev_pop(sq_dist), 0D)",
}
Z_SCORE_EXPR = "IF(std_sq_dist > 0, (sq_dist - mean_sq_dist) / std_sq_dist, 0D)"

# Accuracy for ``percentile_approx``: the rank error is at most the value count divided by this.
QUANTILE_ACCURACY = 10_000


def validate_threshold(n_stdev: float) -> None:
    if not 0 <= n_stdev < float("inf"):
        raise ValueError(
            f"the number of deviations must be finite and not negative, got {n_stdev}"
        )


def sq_dist_limit(n_stdev: float = N_STDEV) -> str:
    """Return the SQL expression for a cluster's outlier threshold on squared distance."""
    validate_threshold(n_stdev)
    return f"mean_sq_dist + {double(n_stdev)} * std_sq_dist"


def is_outlier_expr(n_stdev: float = N_STDEV, sq_dist: str = "sq_dist") -> str:
    """Return the outlier predicate for a cluster's own points. It is false when ``std_sq_dist`` is 0."""
    return f"(std_sq_dist > 0 AND {sq_dist} > {sq_dist_limit(n_stdev)})"


def distance_stats(
    points: DataFrame,
    features: Sequence[str] = XY,
    by: Sequence[str] = CLUSTER_KEYS,
    centres: DataFrame | None = None,
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the centroid table with ``mean_sq_dist``, ``std_sq_dist`` and any extra aggregates in ``also``.

    Pass precomputed centroids as ``centres`` to save a scan.
    """
    centres = materialise(
        centroids(points, features, by) if centres is None else centres
    )
    centroid_aggs = {
        name: f"first({quote(name)})" for name in centres.columns if name not in by
    }
    distances = with_sq_dist(
        points.select(*quoted([*by, *features])), centres, features, by
    )
    return materialise(
        aggregate(
            distances, by, {**centroid_aggs, **DISTANCE_STATS_AGGS, **(also or {})}
        )
    )


def score_outliers(
    points: DataFrame,
    features: Sequence[str] = XY,
    by: Sequence[str] = CLUSTER_KEYS,
    n_stdev: float = N_STDEV,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Join each point to its cluster's ``distance_stats`` and add ``sq_dist``, ``z_score`` and a 0/1 ``outlier`` flag."""
    score_exprs = {
        "z_score": Z_SCORE_EXPR,
        "outlier": f"int({is_outlier_expr(n_stdev)})",
    }
    if stats is None:
        stats = distance_stats(points, features, by)
    return with_columns(with_sq_dist(points, stats, features, by), score_exprs)


def flag_outliers(
    points: DataFrame,
    features: Sequence[str] = XY,
    by: Sequence[str] = CLUSTER_KEYS,
    n_stdev: float = N_STDEV,
    stats: DataFrame | None = None,
    name: str = "outlier",
) -> DataFrame:
    """Add a flag column ``name`` that is 1 for outliers and 0 otherwise."""
    scored = score_outliers(points, features, by, n_stdev, stats)
    passthrough_cols = [column for column in points.columns if column != name]
    return scored.selectExpr(*quoted(passthrough_cols), f"outlier AS {quote(name)}")


def score_against_clusters(
    points: DataFrame,
    stats: DataFrame,
    features: Sequence[str] = XY,
    threshold_expr: str = sq_dist_limit(),
    label_col: str = "cluster_id",
) -> DataFrame:
    """Score out-of-sample points, adding the nearest cluster's id, ``sq_dist`` and ``outlier``.

    ``threshold_expr`` is a SQL expression over ``stats``. Unlike in ``score_outliers``, a cluster with
    zero standard deviation does flag points farther out than its members. If there are no clusters,
    nothing is flagged.
    """
    matched = with_nearest_centroid(
        points,
        with_columns(stats, {"_limit": threshold_expr}),
        features,
        label_col,
        carry=["_limit"],
    )
    return with_columns(matched, {"outlier": "IF(sq_dist > _limit, 1, 0)"}).drop(
        "_limit"
    )


def count_outliers(
    points: DataFrame,
    features: Sequence[str] = XY,
    by: Sequence[str] = CLUSTER_KEYS,
    n_stdev: float = N_STDEV,
) -> DataFrame:
    """Return each cluster's size, distance statistics, outlier threshold and outlier count."""
    aggs = {
        "n_points": "count(*)",
        "mean_sq_dist": "first(mean_sq_dist)",
        "std_sq_dist": "first(std_sq_dist)",
        "sq_dist_limit": f"first({sq_dist_limit(n_stdev)})",
        "n_outliers": "sum(outlier)",
    }
    return aggregate(score_outliers(points, features, by, n_stdev), by, aggs)


def distance_quantiles(
    points: DataFrame,
    quantiles: Mapping[str, float],
    features: Sequence[str] = XY,
    by: Sequence[str] = CLUSTER_KEYS,
) -> DataFrame:
    """Return each cluster's size and approximate squared-distance quantiles, one column per entry in ``quantiles``."""
    quantiles_expr = f"percentile_approx(sq_dist, array({', '.join(map(double, quantiles.values()))}), {QUANTILE_ACCURACY})"
    distances = with_sq_dist(points, centroids(points, features, by), features, by)
    summary = aggregate(
        distances, by, {"n_points": "count(*)", "_estimates": quantiles_expr}
    )
    columns = [f"_estimates[{i}] AS {name}" for i, name in enumerate(quoted(quantiles))]
    return summary.selectExpr(*quoted(by), "n_points", *columns)


def get_farthest_points(
    points: DataFrame,
    key: str,
    limit: int,
    features: Sequence[str] = XY,
    n_stdev: float = N_STDEV,
) -> DataFrame:
    """Return the ``limit`` farthest points per cluster, scored and ranked by ``point_rank``.

    Clusters whose ``std_sq_dist`` is 0 are excluded.
    """
    stats = distance_stats(points, features).where("std_sq_dist > 0")
    scored = score_outliers(points, features, n_stdev=n_stdev, stats=stats).selectExpr(
        "*", "-sq_dist AS _nearness"
    )
    return get_top_n_rows(
        scored, ["_nearness", key], limit, "point_rank", CLUSTER_KEYS
    ).drop("_nearness")


def flag_top_fraction(
    points: DataFrame, fraction: float, features: Sequence[str] = XY
) -> DataFrame:
    """Flag roughly the top ``fraction`` of all points by ``z_score``, using an approximate quantile as the ``cutoff``."""
    if not 0 < fraction < 1:
        raise ValueError(f"the share must lie between 0 and 1, got {fraction}")
    scored = score_outliers(points, features)
    (cutoff,) = scored.selectExpr(
        f"percentile_approx(z_score, {double(1 - fraction)}, {QUANTILE_ACCURACY})"
    ).first()
    cutoff = double(cutoff or 0.0)
    return with_columns(
        scored, {"cutoff": cutoff, "outlier": f"int(z_score > {cutoff})"}
    )


def rescore_small_clusters(
    points: DataFrame, features: Sequence[str] = XY, n_stdev: float = N_STDEV
) -> DataFrame:
    """Score points against the nearest large cluster when their own is too small to flag outliers.

    Among n values no z-score exceeds ``sqrt(n - 1)`` (Samuelson, 1968), so at 5 standard deviations
    the regular test cannot flag any point in a cluster of fewer than 27.
    """
    is_large = f"n_points > {double(n_stdev**2 + 1)}"
    centres = materialise(centroids(points, features))
    large_cluster_stats = distance_stats(
        points, features, centres=centres.where(is_large)
    )
    small_cluster_points = lookup_join(
        points, centres.where(f"NOT {is_large}").select(*CLUSTER_KEYS), CLUSTER_KEYS
    )
    return score_against_clusters(
        small_cluster_points,
        large_cluster_stats,
        features,
        sq_dist_limit(n_stdev),
        "host_cluster_id",
    )


def find_misassigned(points: DataFrame, features: Sequence[str] = XY) -> DataFrame:
    """Return the points that are strictly closer to another cluster's centroid than to their own."""
    centres = materialise(centroids(points, features).drop("n_points"))
    distances = with_sq_dist(points, centres, features).withColumnRenamed(
        "sq_dist", "own_sq_dist"
    )
    matched = with_nearest_centroid(
        distances.drop(*centre_columns(features)),
        centres,
        features,
        "nearest_cluster_id",
        "nearest_sq_dist",
    )
    return matched.where("nearest_sq_dist < own_sq_dist")
