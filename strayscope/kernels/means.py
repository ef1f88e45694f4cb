"""K-means and outlier detection kernels for a bounded-size set of points."""

import numpy as np

from strayscope.kernels.distances import find_nearest_centres, sq_distances
from strayscope.kernels.sketch import weighted_means

# A standard deviation at or below this fraction of the mean is rounding noise and is treated as zero.
SPREAD_EPSILON = 1e-9

_LIMB_SCALES = (2.0**20, 2.0**40, 2.0**60)
_MAX_REFINEMENTS = 100
_LABEL_CHANGE_TOLERANCE = 0.001


def tally(points: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Return one row per label: its point count, then its coordinate sums split into three fixed-point limbs.

    Sums of 20-bit limbs are exact in a double for up to 2**33 scaled points per label, so merging partial
    aggregates is bit-identical in any order. Beyond that the last bit can vary, as in any floating-point sum.
    """
    columns = [np.bincount(labels, minlength=n_labels)]
    residual = points
    for scale in _LIMB_SCALES:
        limb = np.rint(residual * scale) * (1 / scale)
        columns += [np.bincount(labels, values, n_labels) for values in limb.T]
        residual = residual - limb
    return np.array(columns, dtype=np.float64).T


def means_from_totals(totals: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Return the centroid for each row of ``totals``, or the ``fallback`` row where the count is zero."""
    counts = totals[:, :1]
    limbs = (totals[:, 1:] / np.maximum(counts, 1)).reshape(
        len(totals), len(_LIMB_SCALES), -1
    )
    return np.where(counts > 0, limbs.sum(axis=1), fallback)


def seed_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed ``k`` centres with greedy k-means++ (Arthur and Vassilvitskii, 2007); fewer if distinct points run out."""
    n_trials = 2 + int(np.log(k))
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_dist = sq_distances(points, points[centre_indices[0]])
    while len(centre_indices) < k and min_sq_dist.any():
        cumulative_weights = np.cumsum(weights * min_sq_dist)
        candidates = np.searchsorted(
            cumulative_weights, (1 - rng.random(n_trials)) * cumulative_weights[-1]
        )
        candidate_sq_dist = np.minimum(
            min_sq_dist, sq_distances(points[candidates, None], points)
        )
        best = (candidate_sq_dist @ weights).argmin()
        centre_indices.append(candidates[best])
        min_sq_dist = candidate_sq_dist[best]
    return points[centre_indices]


def refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until labels converge. Reseed empty clusters at the points farthest from their centres."""
    labels = np.full(len(points), -1)
    for _ in range(_MAX_REFINEMENTS):
        prev_labels = labels
        labels = find_nearest_centres(points, centres)
        means = weighted_means(points, weights, labels, len(centres))
        empty_clusters = np.flatnonzero(np.isnan(means[:, 0]))
        if len(empty_clusters):
            means[empty_clusters] = points[
                np.argsort(-sq_distances(points, means[labels]))[: len(empty_clusters)]
            ]
        elif (
            weights @ (labels != prev_labels) <= _LABEL_CHANGE_TOLERANCE * weights.sum()
        ):
            break
        centres = means
    return centres


def fit_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Fit weighted k-means and return at most ``k`` centres."""
    return refine_centres(
        points, weights, seed_centres(points, weights, k, np.random.default_rng(seed))
    )


def farthest_first(points: np.ndarray, k: int) -> tuple[list[int], float]:
    """Return up to ``k`` farthest-first point indices (Gonzalez, 1985) and their minimum pairwise squared distance."""
    indices, separation = [0], np.inf
    min_sq_dist = sq_distances(points, points[0])
    while len(indices) < k and min_sq_dist.any():
        indices.append(int(min_sq_dist.argmax()))
        separation = min_sq_dist[indices[-1]]
        min_sq_dist = np.minimum(min_sq_dist, sq_distances(points, points[indices[-1]]))
    return indices, separation


def outlier_mask(points: np.ndarray, labels: np.ndarray, n_stdev: float) -> np.ndarray:
    """Return a boolean mask of outliers. Each cluster must be fully contained in this block."""
    counts = np.maximum(np.bincount(labels), 1)

    def cluster_mean(values: np.ndarray) -> np.ndarray:
        return (np.bincount(labels, values) / counts)[labels]

    sq_dist = sum(np.square(values - cluster_mean(values)) for values in points.T)
    mean = cluster_mean(sq_dist)
    stdev = np.sqrt(cluster_mean(np.square(sq_dist - mean)))
    return (sq_dist > mean + n_stdev * stdev) & (stdev > SPREAD_EPSILON * mean)
