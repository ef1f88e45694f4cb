"""Distances from a block of points to a set of centres. Points are the rows of a matrix."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

_CHUNK_VALUES = 65_536
_MAX_BRUTE_FORCE_TERMS = 16_384
_ROUNDING_ERROR_PER_TERM = 4e-7
_GRID_SIDE = 64
_CANDIDATES_PER_CELL = 4


def columns_to_matrix(columns: Iterable) -> np.ndarray:
    """Stack Arrow columns as the columns of a float64 matrix."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    ).T


def sq_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances between broadcast rows, summing in axis order to be bit-identical to the SQL form."""
    total = np.square(left[..., 0] - right[..., 0])
    for axis in range(1, left.shape[-1]):
        total += np.square(left[..., axis] - right[..., axis])
    return total


def chunk_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices sized so that each chunk's distance matrix fits in the CPU cache."""
    chunk_size = max(1, _CHUNK_VALUES // n_columns)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index.

    Centres are ranked with a single-precision matrix product. If several are within rounding
    error of the best, that point's distances are recomputed exactly.
    """
    if points.size * len(centres) <= _MAX_BRUTE_FORCE_TERMS:
        return sq_distances(centres[:, None], points).argmin(axis=0)
    with np.errstate(over="ignore", invalid="ignore"):
        coeffs = np.column_stack([-2 * centres, np.square(centres).sum(axis=1)]).astype(
            np.float32
        )
        augmented = np.ones((coeffs.shape[1], len(points)), dtype=np.float32)
        augmented[:-1] = points.T
        tol = (
            _ROUNDING_ERROR_PER_TERM
            * (len(augmented) + 2)
            * (np.square(augmented).sum(axis=0) + coeffs[:, -1].max())
        )
        # Per point, count the candidate centres and sum their indices. With one candidate, the sum is its index.
        reducer = np.array(
            [np.ones(len(centres)), np.arange(len(centres))], dtype=np.float32
        )
        candidate_stats = np.empty((2, len(points)), dtype=np.int64)
        for chunk in chunk_slices(len(points), len(centres)):
            scores = coeffs @ augmented[:, chunk]
            candidate_stats[:, chunk] = reducer @ (
                scores <= scores.min(axis=0) + tol[chunk]
            ).astype(np.float32)
    labels = candidate_stats[1]
    ambiguous_rows = np.flatnonzero(candidate_stats[0] != 1)
    for chunk in chunk_slices(len(ambiguous_rows), len(centres)):
        rows = ambiguous_rows[chunk]
        labels[rows] = sq_distances(points[rows, None], centres).argmin(axis=1)
    return labels


class CentreFinder:
    """Grid-indexed ``find_nearest_centres`` for tasks that process many blocks of scaled points.

    Each cell of a grid over the unit square has only a few candidate nearest centres. Once enough points
    have been seen to amortize building the index, 2D points are compared only with their cell's candidates.
    """

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self._n_seen = 0

    def __call__(self, points: np.ndarray) -> np.ndarray:
        self._n_seen += len(points)
        if points.shape[1] != 2 or self._n_seen < 4 * _GRID_SIDE**2:
            return find_nearest_centres(points, self.centres)
        (x, y), (centre_x, centre_y) = points.T, np.array(self.centres.T)
        column, row = np.clip(points.T * _GRID_SIDE + 1, 0, _GRID_SIDE + 1).astype(
            np.int64
        )
        candidates = self._rivals.take(column * (_GRID_SIDE + 2) + row, axis=1)
        labels, min_sq_dist = candidates[0], np.inf
        for index in candidates:
            sq_dist = np.square(x - centre_x.take(index)) + np.square(
                y - centre_y.take(index)
            )
            labels = labels + (sq_dist < min_sq_dist) * (index - labels)
            min_sq_dist = np.minimum(sq_dist, min_sq_dist)
        if len(fallback_rows := np.flatnonzero(labels < 0)):
            labels[fallback_rows] = find_nearest_centres(
                points[fallback_rows], self.centres
            )
        return labels

    @cached_property
    def _rivals(self) -> np.ndarray:
        """Sorted indices, per cell, of centres that may be as close to part of it as its midpoint's nearest centre.

        Entries are all -1 for cells with too many candidates, and for the padding that covers out-of-bounds points.
        """
        midpoints = (
            np.indices((_GRID_SIDE, _GRID_SIDE)).reshape(2, -1).T + 0.5
        ) / _GRID_SIDE
        candidates = np.empty((_CANDIDATES_PER_CELL, len(midpoints)), dtype=np.int64)
        for chunk in chunk_slices(len(midpoints), len(self.centres)):
            sq_dist = sq_distances(midpoints[chunk, None], self.centres)
            best = sq_dist.argmin(axis=1)[:, None]
            slack = (
                sum(np.abs(values - values[best]) for values in self.centres.T)
                / _GRID_SIDE
            )
            cells, ids = np.nonzero(
                sq_dist
                <= (np.take_along_axis(sq_dist, best, axis=1) + slack) * (1 + 1e-9)
                + 1e-15
            )
            counts = np.bincount(cells)
            offsets = (
                counts.cumsum()
                - counts
                + np.minimum(np.arange(_CANDIDATES_PER_CELL)[:, None], counts - 1)
            )
            candidates[:, chunk] = np.where(
                counts <= _CANDIDATES_PER_CELL, ids[offsets], -1
            )
        grid = candidates.reshape(-1, _GRID_SIDE, _GRID_SIDE)
        return np.pad(grid, [(0, 0), (1, 1), (1, 1)], constant_values=-1).reshape(
            _CANDIDATES_PER_CELL, -1
        )
