"""Centroids of labelled points and point-to-centroid distances.

A centroid table has one row per cluster and a column ``centre_<feature>`` for each feature.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from strayscope.functions.expressions import (
    aggregate,
    mean,
    add_prefix,
    quote,
    sq_distance,
    with_columns,
)
from strayscope.operators.lookup import lookup_join
from strayscope.settings import CLUSTER_KEYS, XY


def centre_columns(features: Sequence[str]) -> list[str]:
    return add_prefix("centre_", features)


def centroids(
    points: DataFrame,
    features: Sequence[str] = XY,
    keys: Sequence[str] = CLUSTER_KEYS,
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute each cluster's ``n_points`` and centroid, plus any extra aggregates in ``also``, in one pass."""
    mean_exprs = dict(zip(centre_columns(features), map(mean, features), strict=True))
    return aggregate(
        points, keys, {"n_points": "count(*)", **mean_exprs, **(also or {})}
    )


def merge_centroids(
    centres: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = XY,
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """Roll up a centroid table into size-weighted group centroids without rescanning the points."""
    mean_exprs = {
        name: mean(name, weight="n_points") for name in centre_columns(features)
    }
    return aggregate(
        centres, keys, {"n_points": "sum(n_points)", **mean_exprs, **(also or {})}
    )


def with_sq_dist(
    points: DataFrame,
    centres: DataFrame,
    features: Sequence[str] = XY,
    on: Sequence[str] = CLUSTER_KEYS,
) -> DataFrame:
    """Join each point to its cluster's row in ``centres`` and add ``sq_dist``, the squared distance to that centre."""
    return with_columns(
        lookup_join(points, centres, on),
        {"sq_dist": sq_distance(features, centre_columns(features))},
    )


def relabel(
    points: DataFrame, mapping_df: DataFrame, on: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Left join the cluster labels in ``mapping_df`` onto the points. Unmatched clusters get null labels."""
    label_columns = [name for name in mapping_df.columns if name not in on]
    return lookup_join(points, mapping_df, on, "left").select(
        *map(quote, [*points.columns, *label_columns])
    )
