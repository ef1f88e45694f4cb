"""Drift metrics that compare new points with previously fitted clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strayscope.functions.expressions import aggregate, mean, quote, quoted, sq_distance
from strayscope.operators.centroids import centre_columns, centroids
from strayscope.operators.kmeans import refit
from strayscope.operators.lookup import lookup_join, materialise
from strayscope.operators.nearest import Centres, assign_clusters, with_nearest_centroid
from strayscope.operators.scaling import require_points
from strayscope.settings import CLUSTER_KEYS, XY


def drift_by_period(
    old_df: DataFrame, new_df: DataFrame, period: str, features: Sequence[str] = XY
) -> DataFrame:
    """Assign new points to the nearest centroid of the labelled ``old_df`` and report drift per period.

    ``arrival_share`` is a cluster's share of the period's points, ``base_share`` its share of the old
    points, and ``shift`` the distance from its centroid to the mean of its newly assigned points.
    """
    centres = materialise(centroids(old_df, features))
    (n_old,) = centres.selectExpr("sum(n_points)").first()
    require_points(n_old, features)
    aggs = {"n_arrivals": "count(*)"} | {name: mean(name) for name in features}
    stats_df = materialise(
        aggregate(
            with_nearest_centroid(new_df, centres, features),
            [period, *CLUSTER_KEYS],
            aggs,
        )
    )
    totals_df = aggregate(stats_df, [period], {"_n_in_period": "sum(n_arrivals)"})
    return lookup_join(
        lookup_join(stats_df, centres, CLUSTER_KEYS), totals_df, [period]
    ).selectExpr(
        quote(period),
        *CLUSTER_KEYS,
        "n_arrivals",
        "n_arrivals / _n_in_period AS arrival_share",
        f"n_points / {n_old} AS base_share",
        f"sqrt({sq_distance(features, centre_columns(features))}) AS shift",
    )


def refit_with_new_points(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str] = XY
) -> DataFrame:
    """Refit k-means on labelled ``old_df`` and unlabelled ``new_df``, warm-starting from the old centroids.

    Cluster ids are preserved. Returns each centre's new position, its old and new point counts
    (``n_old``, ``n_new``) and the number of old points that stayed in the cluster (``n_kept``).
    """
    centroids_df = materialise(centroids(old_df, features))
    require_points(not centroids_df.isEmpty(), features)
    cols = quoted(features)
    df = old_df.selectExpr(*cols, "cluster_id AS _before").unionByName(
        new_df.select(*cols), allowMissingColumns=True
    )
    centres = refit(
        df,
        Centres.from_table(centroids_df, "cluster_id", centre_columns(features)),
        features,
    )
    count_exprs = {
        "n_old": "count(_before)",
        "n_new": "count_if(_before IS NULL)",
        "n_kept": "count_if(_before = cluster_id)",
    }
    counts_df = aggregate(
        assign_clusters(df, centres, features), CLUSTER_KEYS, count_exprs
    )
    report = lookup_join(
        centres.to_table(old_df.sparkSession, "cluster_id", features),
        counts_df,
        CLUSTER_KEYS,
        "left",
    )
    return report.fillna(0, list(count_exprs))
