"""The bisecting k-means model: a binary tree of two-way cluster splits."""

from functools import cached_property

import numpy as np

from strayscope.kernels.distances import find_nearest_centres, sq_distances
from strayscope.kernels.means import fit_centres, means_from_totals


class SplitTree:
    """Splits keyed by path from the root, such as ``"01"``. Each routes a point to the nearer of two centres."""

    def __init__(self, splits: dict[str, np.ndarray]):
        self.splits = splits
        self.leaves = sorted(
            {path + side for path in splits for side in "01"} - splits.keys()
        ) or [""]

    def grown(
        self, points: np.ndarray, weights: np.ndarray, n_leaves: int, seed: int
    ) -> "SplitTree":
        """Return a tree grown by 2-means, always splitting the leaf that most reduces the squared error."""
        splits, candidates = dict(self.splits), {}

        def add_candidate(path: str, indices: np.ndarray) -> None:
            centres = fit_centres(points[indices], weights[indices], 2, seed)
            labels = find_nearest_centres(points[indices], centres)
            left_weight, right_weight = np.bincount(labels, weights[indices], 2)
            if left_weight and right_weight:
                gain = (
                    left_weight
                    * right_weight
                    / (left_weight + right_weight)
                    * sq_distances(centres[0], centres[1])
                )
                candidates[path] = (
                    gain,
                    centres,
                    indices[labels == 0],
                    indices[labels == 1],
                )

        leaf_ids = self.route(points)
        for leaf_id in np.unique(leaf_ids):
            add_candidate(self.leaves[leaf_id], np.flatnonzero(leaf_ids == leaf_id))
        while candidates and len(splits) + 1 < n_leaves:
            path = max(candidates, key=lambda leaf_path: candidates[leaf_path][0])
            _, splits[path], left_indices, right_indices = candidates.pop(path)
            add_candidate(path + "0", left_indices)
            add_candidate(path + "1", right_indices)
        return SplitTree(splits)

    def route(self, points: np.ndarray) -> np.ndarray:
        """Return each point's index in ``leaves``. All points descend one level at a time; a leaf is its own child."""
        if not self.splits:
            return np.zeros(len(points), dtype=np.int64)
        root, children, centre_pairs = self._nodes
        nodes = np.full(len(points), root)
        for _ in range(max(map(len, self.leaves))):
            left_sq_dist, right_sq_dist = (
                sq_distances(points, centres.take(nodes, axis=1).T)
                for centres in centre_pairs
            )
            nodes = children.take(2 * nodes + (right_sq_dist < left_sq_dist))
        return nodes

    def recentred(self, leaf_totals: np.ndarray) -> "SplitTree":
        """Return a tree with both centres of every split updated to the means of their subtrees."""
        return SplitTree(
            {
                path: means_from_totals(self._sides(path, leaf_totals), centres)
                for path, centres in self.splits.items()
            }
        )

    def max_move(self, other: "SplitTree") -> float:
        """Return the largest distance between corresponding centres. ``other`` must have the same shape."""
        sq_shifts = [
            sq_distances(centres, other.splits[path]).max()
            for path, centres in self.splits.items()
        ]
        return float(np.sqrt(max(sq_shifts, default=0)))

    def pruned(self, leaf_counts: np.ndarray) -> "SplitTree":
        """Return a tree without the splits that have an empty side. The grouping of counted points is unchanged."""
        retained_splits, stack = {}, [("", "")]
        while stack:
            old_path, new_path = stack.pop()
            if old_path not in self.splits:
                continue
            left_count, right_count = self._sides(old_path, leaf_counts)
            if left_count and right_count:
                retained_splits[new_path] = self.splits[old_path]
                stack += [(old_path + side, new_path + side) for side in "01"]
            else:
                stack.append((old_path + ("0" if left_count else "1"), new_path))
        return SplitTree(retained_splits)

    @cached_property
    def _nodes(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The flattened tree, leaves first: root index, each node's two children, and centres by side and axis."""
        node_ids = {
            path: node_id for node_id, path in enumerate([*self.leaves, *self.splits])
        }
        children = [
            node_ids.get(path + side, node_id)
            for path, node_id in node_ids.items()
            for side in "01"
        ]
        centre_pairs = np.stack(
            [self.splits.get(path, self.splits[""]) for path in node_ids], axis=-1
        )
        return node_ids[""], np.array(children), np.ascontiguousarray(centre_pairs)

    def _sides(self, path: str, leaf_values: np.ndarray) -> np.ndarray:
        """Sum ``leaf_values`` over the left and right subtrees of a split."""
        start, middle, end = np.searchsorted(
            self.leaves, [path + "0", path + "1", path + "2"]
        )
        return np.array(
            [leaf_values[start:middle].sum(axis=0), leaf_values[middle:end].sum(axis=0)]
        )
