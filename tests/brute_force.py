"""Brute-force reference implementations that share no code with the library."""

import numpy as np


def scale(points: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = points if like is None else like
    mins = like.min(axis=0)
    ranges = np.ptp(like, axis=0)
    return np.where(ranges > 0, (points - mins) / np.where(ranges > 0, ranges, 1), 0.5)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - others[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chunks = [
        distances(points[start : start + 2000], centres).argmin(axis=1)
        for start in range(0, len(points), 2000)
    ]
    labels = np.concatenate(chunks)
    return labels, ((points - centres[labels]) ** 2).sum(axis=1)


def centroids(points: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids = np.unique(labels)
    return ids, np.array([points[labels == label].mean(axis=0) for label in ids])


def own_sq_dist(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    ids, centres = centroids(points, labels)
    return ((points - centres[np.searchsorted(ids, labels)]) ** 2).sum(axis=1)


def z_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    sq_dist = own_sq_dist(points, labels)
    scores = np.zeros(len(points))
    for label in np.unique(labels):
        values = sq_dist[labels == label]
        if values.std() > 1e-9 * values.mean():
            scores[labels == label] = (values - values.mean()) / values.std()
    return scores


def outliers(points: np.ndarray, labels: np.ndarray, n_stdev: float = 5) -> np.ndarray:
    return (z_scores(points, labels) > n_stdev).astype(int)


def trim_rounds(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the trimming round in which each point is removed as an outlier, or 0 if it is never removed."""
    removal_round = np.zeros(len(points), dtype=int)
    while True:
        remaining = np.flatnonzero(removal_round == 0)
        flagged = remaining[outliers(points[remaining], labels[remaining]) == 1]
        if not len(flagged):
            return removal_round
        removal_round[flagged] = removal_round.max() + 1


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    ids, cluster_indices, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for i, cluster in enumerate(cluster_indices):
        totals = np.bincount(cluster_indices, distances(points[[i]], points)[0])
        if counts[cluster] > 1 and len(ids) > 1:
            intra_dist = totals[cluster] / (counts[cluster] - 1)
            inter_dist = np.delete(totals / counts, cluster).min()
            scores[i] = (
                0
                if intra_dist == inter_dist
                else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            )
    return scores


def single_linkage(
    ids: np.ndarray, positions: np.ndarray, n_groups: int = 1
) -> tuple[list[tuple], np.ndarray]:
    """Merge pairs by increasing distance. Return the merges ``(a, b, sq_dist, members)`` and each id's group number."""
    sq_dists = distances(positions, positions)
    left, right = np.nonzero(ids[:, None] < ids[None, :])
    groups, merges = ids.copy(), []
    for pair in np.lexsort([ids[right], ids[left], sq_dists[left, right]]):
        if len(merges) >= len(ids) - n_groups:
            break
        a, b = left[pair], right[pair]
        if groups[a] != groups[b]:
            members = np.isin(groups, [groups[a], groups[b]])
            groups[members] = ids[members].min()
            merges.append((ids[a], ids[b], sq_dists[a, b], ids[members]))
    return merges, np.unique(groups, return_inverse=True)[1]


def connected_components(
    ids: np.ndarray, points: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    """Return the minimum id in each point's connected component."""
    component_ids = ids.copy()
    visited = np.zeros(len(ids), dtype=bool)
    for start in np.argsort(ids):
        frontier = [] if visited[start] else [start]
        while frontier:
            with np.errstate(over="ignore"):
                neighbours = np.flatnonzero(
                    ~visited
                    & (distances(points[[frontier.pop()]], points)[0] <= max_sq_dist)
                )
            visited[neighbours], component_ids[neighbours] = True, ids[start]
            frontier.extend(neighbours)
    return component_ids


def daily_kmeans(
    points: np.ndarray, days: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.full(len(points), -1)
    centres = centres.copy()
    for day in np.unique(days):
        labels[days == day] = nearest(points[days == day], centres)[0]
        nonempty_ids, means = centroids(points[labels >= 0], labels[labels >= 0])
        centres[nonempty_ids] = means
    return np.bincount(labels, minlength=len(centres)), centres


def are_linearly_separable(left: np.ndarray, right: np.ndarray) -> bool:
    """Return whether a line separates two 2D point sets, i.e. their difference vectors span less than 180 degrees."""
    diffs = (_convex_hull(left)[:, None] - _convex_hull(right)[None]).reshape(-1, 2)
    angles = np.sort(np.arctan2(diffs[:, 1], diffs[:, 0]))
    return bool(
        np.abs(diffs).sum(axis=1).all()
        and np.diff(angles, append=angles[0] + 2 * np.pi).max() > np.pi
    )


def _convex_hull(points: np.ndarray) -> np.ndarray:
    sorted_points = sorted(set(map(tuple, points.tolist())))
    vertices = []
    for scan_order in (sorted_points, sorted_points[::-1]):
        chain = []
        for x, y in scan_order:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                chain.pop()
            chain.append((x, y))
        vertices += chain
    return np.array(vertices)
