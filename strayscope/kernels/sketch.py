"""A mergeable grid sketch: one representative point per occupied cell, weighted by the cell's point count."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_FINEST_BITS = 60
_BUFFERED_SKETCHES = 16


class Sketch(NamedTuple):
    """Weighted points representing grid cells. Each ``level`` halves the cells along one more axis."""

    points: np.ndarray
    weights: np.ndarray
    level: int

    @classmethod
    def of(cls, points: np.ndarray) -> "Sketch":
        return cls(points, np.ones(len(points)), _FINEST_BITS * points.shape[1])

    @classmethod
    def from_bytes(cls, data: bytes) -> "Sketch":
        values = np.frombuffer(data)
        columns = values[2:].reshape(int(values[1]) + 1, -1)
        return cls(columns[1:].T, columns[0], int(values[0]))

    def to_bytes(self) -> bytes:
        return np.concatenate(
            [[self.level, self.points.shape[1]], self.weights, self.points.T.ravel()]
        ).tobytes()


def condense(sketches: Iterable[Sketch], max_cells: int) -> Sketch | None:
    """Merge sketches on the finest grid with at most ``max_cells`` occupied cells.

    The grids are nested and fixed, and each cell is represented by its point with the smallest hash,
    so the result is bitwise identical regardless of input order or partitioning.
    Every point is accounted for: an outlier keeps its own cell and duplicates keep their total weight.
    """
    buffered, n_buffered_points = [], 0
    for sketch in sketches:
        buffered.append(sketch)
        n_buffered_points += len(sketch.points)
        if n_buffered_points > _BUFFERED_SKETCHES * max_cells:
            buffered = [_merge(buffered, max_cells)]
            n_buffered_points = max_cells
    return _merge(buffered, max_cells) if n_buffered_points else None


def weighted_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Return the weighted mean point for each label, or NaN for a label with no points."""
    sums = np.array(
        [np.bincount(labels, weights * values, n_labels) for values in points.T]
    )
    with np.errstate(invalid="ignore"):
        return (sums / np.bincount(labels, weights, n_labels)).T


def _merge(sketches: list[Sketch], max_cells: int) -> Sketch:
    points = np.concatenate([sketch.points for sketch in sketches])
    weights = np.concatenate([sketch.weights for sketch in sketches])
    level = _find_grid_level(
        points, min(sketch.level for sketch in sketches), max_cells
    )
    hash_order = np.argsort(_hash_rows(points.T))
    _, first_indices, cell_ids = np.unique(
        _cell_keys(points, level)[hash_order], return_index=True, return_inverse=True
    )
    return Sketch(
        np.asfortranarray(points[hash_order[first_indices]] + 0.0),
        np.bincount(cell_ids, weights[hash_order]),
        level,
    )


def _find_grid_level(points: np.ndarray, max_level: int, max_cells: int) -> int:
    def is_within_limit(level: int) -> bool:
        return np.count_nonzero(np.diff(np.sort(_cell_keys(points, level)))) < max_cells

    if is_within_limit(max_level):
        return max_level
    min_level = -int(np.frexp(np.abs(points).max())[1]) * points.shape[1]
    while max_level - min_level > 1:
        mid_level = (min_level + max_level) // 2
        min_level, max_level = (
            (mid_level, max_level)
            if is_within_limit(mid_level)
            else (min_level, mid_level)
        )
    return min_level


def _cell_keys(points: np.ndarray, level: int) -> np.ndarray:
    """Return a 64-bit hash of the grid cell containing each point."""
    scales = 2.0 ** ((level + np.arange(points.shape[1])) // points.shape[1])
    return _hash_rows(np.trunc(points.T * scales[:, None]))


def _hash_rows(columns: np.ndarray) -> np.ndarray:
    hashes = np.zeros(columns.shape[1], dtype=np.uint64)
    for values in columns:
        hashes ^= (values + 0.0).view(np.uint64)
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes
