"""Spanning trees and connected components for a bounded-size block of nodes or edges."""

from collections.abc import Iterator

import numpy as np

from strayscope.kernels.distances import chunk_slices, sq_distances

N_OCTANTS = 8


def minimum_spanning_tree(
    ids: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's parent id in the minimum spanning tree and the squared distance to it (Prim, 1957).

    Edges are ordered by (distance, lower id, higher id), which makes the tree unique. The root is
    its own parent.
    """
    parents = np.full(len(ids), ids[0])
    edge_weights = np.zeros(len(ids))
    unvisited = np.array(points, order="F")
    min_sq_dist = sq_distances(unvisited, points[0])
    node = 0
    for _ in range(len(ids) - 1):
        # Mark visited nodes with NaN so that all later comparisons exclude them.
        unvisited[node] = min_sq_dist[node] = np.nan
        sq_dist = sq_distances(unvisited, points[node])
        candidates = np.flatnonzero(sq_dist <= min_sq_dist)
        improved = candidates[
            (sq_dist[candidates] < min_sq_dist[candidates])
            | (ids[node] < parents[candidates])
        ]
        min_sq_dist[improved], parents[improved] = sq_dist[improved], ids[node]
        tied = np.flatnonzero(min_sq_dist == np.fmin.reduce(min_sq_dist))
        if len(tied) > 1:
            tied = tied[np.lexsort(np.sort([ids[tied], parents[tied]], axis=0)[::-1])]
        node = tied[0]
        edge_weights[node] = min_sq_dist[node]
    return parents, edge_weights


def octant_neighbour_sq_distances(points: np.ndarray) -> np.ndarray:
    """Return the squared distance from each 2D point to its nearest non-coincident neighbour in each octant."""
    min_sq_dist = np.full(len(points) * N_OCTANTS, np.inf)
    row_offsets = np.arange(len(points))[:, None] * N_OCTANTS
    for chunk in chunk_slices(len(points), len(points)):
        dx, dy = (points[:, axis] - points[chunk, axis, None] for axis in (0, 1))
        sq_dx, sq_dy = dx * dx, dy * dy
        octants = (dx < 0) * np.int8(4) + (dy < 0) * np.int8(2) + (sq_dx < sq_dy)
        sq_dist = sq_dx + sq_dy
        sq_dist[sq_dist == 0] = np.inf
        np.minimum.at(
            min_sq_dist, (row_offsets[chunk] + octants).ravel(), sq_dist.ravel()
        )
    return min_sq_dist.reshape(-1, N_OCTANTS)


def octant_boundary_sq_distances(points: np.ndarray) -> np.ndarray:
    """Return, per point and octant, a squared search radius that stays within the block's bounding box."""
    to_max = points.max(axis=0) - points
    to_min = points - points.min(axis=0)
    quadrant_radii = [
        np.minimum(x[:, 0], y[:, 1]) for x in (to_max, to_min) for y in (to_max, to_min)
    ]
    return np.square(np.repeat(quadrant_radii, 2, axis=0).T)


def union_find_merges(
    left: list[int], right: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Process edges in order and yield (edge index, parent root, child root) for each that merges two components."""
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for edge_index, endpoints in enumerate(zip(left, right, strict=True)):
        parent_root, child_root = sorted(map(find_root, endpoints))
        if parent_root != child_root:
            parents[child_root] = parent_root
            yield edge_index, parent_root, child_root


def connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the graph's sorted node ids and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    return nodes, nodes[roots]
