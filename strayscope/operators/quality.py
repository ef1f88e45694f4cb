"""Clustering quality metrics.

The silhouette uses squared distances. A point's mean squared distance to the members of a cluster
is its squared distance to the centroid plus the cluster's variance (``spread``), so the exact
pairwise value can be computed in one scan without a self-join.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from strayscope.functions.expressions import (
    aggregate,
    double,
    quote,
    quoted,
    with_columns,
)
from strayscope.kernels.distances import chunk_slices, columns_to_matrix, sq_distances
from strayscope.kernels.sketch import weighted_means
from strayscope.operators.blocks import PointBlocks
from strayscope.operators.centre_blocks import CentreBlocks
from strayscope.operators.centroids import (
    centre_columns,
    centroids,
    relabel,
    with_sq_dist,
)
from strayscope.operators.kmeans import Step, fit_many
from strayscope.operators.linkage import nested_cuts, require_group_count
from strayscope.operators.lookup import create_local_df, materialise
from strayscope.operators.nearest import assign_clusters_per_model
from strayscope.settings import CLUSTER_KEYS, SEED, XY


class _Groups(NamedTuple):
    """Per-cluster statistics needed to compute the silhouette, sorted by ascending id."""

    ids: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def from_table(
        cls, table: pa.Table, key: str, features: Sequence[str]
    ) -> "_Groups":
        means = columns_to_matrix(table[name] for name in centre_columns(features))
        return cls(
            table[key].to_numpy(),
            table["n_points"].to_numpy(),
            means,
            table["spread"].to_numpy(),
        )

    @classmethod
    def from_step(cls, step: Step) -> "_Groups":
        non_empty = step.counts > 0
        return cls(
            step.means.ids[non_empty],
            step.counts[non_empty],
            step.means.positions[non_empty],
            step.spreads[non_empty],
        )

    def gaps_to_others(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each point's minimum mean squared distance to these clusters, excluding its own."""
        min_sq_dist = np.empty(len(points))
        for chunk in chunk_slices(len(points), len(self.ids)):
            mean_sq_dists = (
                sq_distances(self.means[:, None], points[chunk]) + self.spreads[:, None]
            )
            mean_sq_dists[self.ids[:, None] == labels[chunk]] = np.inf
            min_sq_dist[chunk] = mean_sq_dists.min(axis=0)
        return min_sq_dist

    def merged(self, new_ids: np.ndarray) -> "_Groups":
        ids, labels = np.unique(new_ids, return_inverse=True)
        counts = np.bincount(labels, self.counts)
        means = weighted_means(self.means, self.counts, labels, len(ids))
        scatter = self.counts * (self.spreads + sq_distances(self.means, means[labels]))
        return _Groups(
            ids, counts.astype(np.int64), means, np.bincount(labels, scatter) / counts
        )


def cluster_silhouettes(points: DataFrame, features: Sequence[str] = XY) -> DataFrame:
    """Return each cluster's size and mean ``silhouette``, plus the mean over all points.

    Silhouettes are null if there is only one cluster.
    """
    centres = materialise(_centroids_with_variance(points, features, CLUSTER_KEYS))
    inter_dist = _min_other_cluster_sq_dist(
        CentreBlocks(centres, centre_columns(features)), features
    )
    distances = with_sq_dist(
        points.select(*quoted([*CLUSTER_KEYS, *features]), inter_dist.alias("_other")),
        centres,
        features,
    )
    intra_dist = "coalesce(try_divide((sq_dist + spread) * n_points, n_points - 1), double('nan'))"
    aggs = {
        "n_points": "count(*)",
        "silhouette": f"avg({_silhouette_expr(intra_dist, '_other')})",
    }
    clusters = materialise(aggregate(distances, CLUSTER_KEYS, aggs))
    (overall,) = clusters.selectExpr(
        "sum(silhouette * n_points) / sum(n_points)"
    ).first()
    return with_columns(
        clusters,
        {"overall_silhouette": "double(NULL)" if overall is None else double(overall)},
    )


def compare_linkage_cuts(
    points: DataFrame, max_groups: int, features: Sequence[str] = XY
) -> DataFrame:
    """Compare single-linkage cuts with 2 to ``max_groups`` groups, sharing scans across all cuts.

    For each cut, returns the minimum and maximum group size, the squared distance between the two
    closest groups, and the silhouette.
    """
    require_group_count(max_groups, least=2)
    mapping, links = nested_cuts(
        materialise(centroids(points, features)), max_groups, features
    )
    labelled = relabel(points.select(*quoted([*CLUSTER_KEYS, *features])), mapping)
    summary = (
        _centroids_with_variance(labelled, features, ["macro_id"])
        .toArrow()
        .sort_by("macro_id")
    )
    finest_cut = _Groups.from_table(summary, "macro_id", features)
    cuts, new_ids = [], finest_cut.ids
    for link in links:
        cuts.append(
            (
                finest_cut.merged(new_ids),
                f"array({', '.join(map(str, new_ids))})[macro_id]",
            )
        )
        new_ids = np.where(
            new_ids == new_ids[link.macro_b], new_ids[link.macro_a], new_ids
        )
    return create_local_df(
        points.sparkSession,
        {
            "n_groups": pa.array([len(groups.ids) for groups, _ in cuts], pa.int32()),
            "min_points": pa.array(
                [groups.counts.min() for groups, _ in cuts], pa.int64()
            ),
            "max_points": pa.array(
                [groups.counts.max() for groups, _ in cuts], pa.int64()
            ),
            "sq_gap": pa.array([link.sq_dist for link in links], pa.float64()),
            "silhouette": pa.array(
                _mean_silhouettes(labelled, cuts, features), pa.float64()
            ),
        },
    )


def compare_cluster_counts(
    points: DataFrame,
    k_values: Sequence[int],
    features: Sequence[str] = XY,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means for each ``k`` in shared passes and return its centres, cost and silhouette.

    The ``k`` with the highest silhouette is marked as ``chosen``.
    """
    k_values = sorted(set(k_values))
    with PointBlocks(points, features) as blocks:
        fits = fit_many(blocks, [(k, seed) for k in k_values])
    fits_by_col = {f"_cluster_{k}": fit for k, fit in zip(k_values, fits, strict=True)}
    labelled = assign_clusters_per_model(
        points,
        {label_col: fit.centres for label_col, fit in fits_by_col.items()},
        features,
    )
    labellings = [
        (_Groups.from_step(fit), label_col) for label_col, fit in fits_by_col.items()
    ]
    silhouettes = np.array(
        [value or 0.0 for value in _mean_silhouettes(labelled, labellings, features)]
    )
    positions = [fit.centres.positions[fit.counts > 0] for fit in fits]
    return create_local_df(
        points.sparkSession,
        {
            "k": pa.array(k_values, pa.int32()),
            "n_points": [fit.counts.sum() for fit in fits],
            **{
                name: [centres[:, axis] for centres in positions]
                for axis, name in enumerate(centre_columns(features))
            },
            "cost": [fit.costs.sum() for fit in fits],
            "silhouette": silhouettes,
            "chosen": np.arange(len(k_values)) == silhouettes.argmax(),
        },
    )


def compare_labellings(sizes: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Build the contingency table of two labellings, weighted by ``n_points``, and add their ``adjusted_rand`` index.

    Pair counts use exact integer arithmetic because their products exceed double precision.
    """
    contingency = materialise(
        aggregate(sizes, [left_col, right_col], {"n_points": "sum(n_points)"})
    )
    margins = contingency.cube(quote(left_col), quote(right_col)).agg(
        expr("grouping_id() AS margin"),
        expr("CAST(sum(n_points) AS decimal(18, 0)) AS n"),
    )
    pair_counts = dict(
        aggregate(margins, ["margin"], {"n_pairs": "sum(n * (n - 1))"}).collect()
    )
    shared_pairs, left_pairs, right_pairs, total_pairs = (
        int(pair_counts.get(margin, 0)) for margin in range(4)
    )
    denominator = (
        total_pairs * (left_pairs + right_pairs) - 2 * left_pairs * right_pairs
    )
    adjusted_rand = (
        Fraction(
            2 * (total_pairs * shared_pairs - left_pairs * right_pairs), denominator
        )
        if denominator
        else 1
    )
    return with_columns(contingency, {"adjusted_rand": double(adjusted_rand)})


def _centroids_with_variance(
    points: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    variances = [
        f"IF(min({name}) = max({name}), 0D, var_pop({name}))"
        for name in quoted(features)
    ]
    return centroids(points, features, by, also={"spread": " + ".join(variances)})


def _silhouette_expr(intra_dist: str, inter_dist: str) -> str:
    return f"""CASE WHEN isnan({inter_dist}) THEN NULL WHEN isnan({intra_dist}) OR {intra_dist} = {inter_dist} THEN 0D
        ELSE ({inter_dist} - {intra_dist}) / greatest({intra_dist}, {inter_dist}) END"""


def _min_other_cluster_sq_dist(blocks: CentreBlocks, features: Sequence[str]) -> Column:
    """Return each point's minimum mean squared distance to any other cluster, or NaN if there is none."""

    @arrow_udf("double")
    def sq_dist_to_other_clusters(
        labels: pa.Array, *feature_arrays: pa.Array
    ) -> pa.Array:
        points = columns_to_matrix(feature_arrays)
        labels = labels.to_numpy()
        min_sq_dist = np.full(len(points), np.inf)
        for block, rows in blocks.near(points, min_sq_dist):
            groups = _Groups(
                block.ids, block["n_points"], block.positions, block["spread"]
            )
            min_sq_dist[rows] = np.minimum(
                min_sq_dist[rows], groups.gaps_to_others(points[rows], labels[rows])
            )
        return pa.array(np.where(np.isinf(min_sq_dist), np.nan, min_sq_dist))

    return sq_dist_to_other_clusters(*quoted([*CLUSTER_KEYS, *features]))


def _mean_silhouettes(
    points: DataFrame,
    labellings: Sequence[tuple[_Groups, str]],
    features: Sequence[str],
) -> list[float | None]:
    """Return the mean silhouette for each labelling, given as a (cluster statistics, label expression) pair."""
    if not labellings:
        return []
    distance_cols = {
        f"_gaps_{i}": _mean_sq_distances(*labelling, features)
        for i, labelling in enumerate(labellings)
    }
    aggs = [
        f"avg({_silhouette_expr(f'{name}.own', f'{name}.other')})"
        for name in distance_cols
    ]
    return list(points.withColumns(distance_cols).selectExpr(*aggs).first())


def _mean_sq_distances(
    groups: _Groups, label_expr: str, features: Sequence[str]
) -> Column:
    """Return each point's mean squared intra-cluster (``own``) and nearest-cluster (``other``) distance, NaN if undefined."""

    @arrow_udf("struct<own: double, other: double>")
    def mean_sq_distances(labels: pa.Array, *feature_arrays: pa.Array) -> pa.Array:
        points = columns_to_matrix(feature_arrays)
        labels = labels.to_numpy()
        indices = np.searchsorted(groups.ids, labels)
        inter_dist = groups.gaps_to_others(points, labels)
        n_other_points = np.where(
            groups.counts[indices] > 1, groups.counts[indices] - 1, np.nan
        )
        intra_dist = (
            (sq_distances(groups.means[indices], points) + groups.spreads[indices])
            * (n_other_points + 1)
            / n_other_points
        )
        return pa.StructArray.from_arrays(
            [intra_dist, np.where(np.isinf(inter_dist), np.nan, inter_dist)],
            ["own", "other"],
        )

    return mean_sq_distances(expr(label_expr), *quoted(features))
