"""Invariant checks for results that depend on random initialisation."""

import numpy as np

from tests import brute_force


def assert_duplicates_share_label(points: np.ndarray, labels: np.ndarray) -> None:
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )


def fraction_nearest_own_centroid(points: np.ndarray, labels: np.ndarray) -> float:
    _, min_sq_dist = brute_force.nearest(
        points, brute_force.centroids(points, labels)[1]
    )
    return np.mean(brute_force.own_sq_dist(points, labels) <= min_sq_dist)


def assert_beats_grid_baseline(points: np.ndarray, labels: np.ndarray) -> None:
    grid_labels = np.minimum(np.floor(points * 12), 11) @ [12, 1]
    assert (
        brute_force.own_sq_dist(points, labels).sum()
        <= brute_force.own_sq_dist(points, grid_labels).sum()
    )


def assert_good_kmeans(
    points: np.ndarray, labels: np.ndarray, settled: float = 0.97
) -> None:
    """Assert that k-means (k=150) on scaled points has few empty clusters, nearly converges and beats a baseline."""
    assert 0 <= labels.min() and labels.max() < 150
    assert len(np.unique(labels)) >= min(135, len(np.unique(points, axis=0)))
    assert_duplicates_share_label(points, labels)
    assert fraction_nearest_own_centroid(points, labels) >= settled
    if points.shape[1] == 2:
        assert_beats_grid_baseline(points, labels)
    else:
        sample = points[
            np.random.default_rng(0).choice(len(points), 150, replace=False)
        ]
        assert (
            brute_force.own_sq_dist(points, labels).sum()
            <= 0.75 * brute_force.nearest(points, sample)[1].sum()
        )


def assert_good_bisection(centres: np.ndarray, groups: np.ndarray) -> None:
    """Assert that the centroids, given in cluster id order, form five linearly separable groups."""
    assert list(dict.fromkeys(groups.tolist())) == [0, 1, 2, 3, 4]
    assert_duplicates_share_label(centres, groups)
    for i in range(5):
        for j in range(i + 1, 5):
            assert brute_force.are_linearly_separable(
                centres[groups == i], centres[groups == j]
            )
    assert (
        brute_force.own_sq_dist(centres, groups).sum()
        <= brute_force.own_sq_dist(centres, groups * 0).sum() / 2
    )


def assert_good_detection_per_feed(result, source) -> None:
    """Check per-feed scaling, clustering and outlier flags. Takes two pandas DataFrames in the same row order."""
    assert result.feed_id.equals(source.feed_id)
    n_converged = 0
    for _, feed in result.groupby("feed_id", dropna=False):
        points = brute_force.scale(source.loc[feed.index, ["x", "y"]].to_numpy())
        labels = feed.cluster_id.to_numpy()
        np.testing.assert_allclose(feed[["x", "y"]], points, rtol=1e-12)
        k = min(150, -(-len(feed) // 100))
        assert 0 <= labels.min() and labels.max() < k
        assert len(set(labels)) >= min(0.8 * k, len(np.unique(points, axis=0)))
        assert_duplicates_share_label(points, labels)
        assert feed.outlier.tolist() == brute_force.outliers(points, labels).tolist()
        n_converged += fraction_nearest_own_centroid(points, labels) * len(feed)
    assert n_converged >= 0.97 * len(result)
