"""Bisecting k-means (Steinbach, Karypis and Kumar, 2000): top-down clustering by repeated binary splits."""

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from strayscope.functions.expressions import aggregate, quoted, with_columns
from strayscope.kernels.distances import columns_to_matrix
from strayscope.kernels.means import tally
from strayscope.kernels.split_tree import SplitTree
from strayscope.operators.blocks import Blocks, InMemoryPoints, PointBlocks
from strayscope.operators.centroids import centre_columns
from strayscope.operators.kmeans import FULL_FIT, StoppingCriteria, sketch_size
from strayscope.operators.linkage import require_group_count
from strayscope.operators.lookup import (
    collect_if_small,
    create_local_df,
    lookup_join,
    materialise,
)
from strayscope.operators.ranking import number_rows
from strayscope.operators.scaling import require_points
from strayscope.settings import N_MACRO_CLUSTERS, N_MICRO_CLUSTERS, SEED, XY


def bisect_points(
    points: DataFrame,
    features: Sequence[str] = XY,
    k: int = N_MICRO_CLUSTERS,
    seed: int = SEED,
    stop: StoppingCriteria = FULL_FIT,
) -> DataFrame:
    """Split points into at most ``k`` clusters, adding ``cluster_id`` and ``tree_path``.

    The path has a ``0`` or ``1`` for each split from the root, so its prefixes identify coarser
    clusterings. Cluster ids are assigned in lexicographic path order.
    """
    require_group_count(k, least=2)
    with PointBlocks(points, features) as blocks:
        tree = fit_tree(blocks, k, seed, stop)

    @arrow_udf("struct<id: int, path: string>")
    def find_leaf(*columns: pa.Array) -> pa.Array:
        leaf_ids = tree.route(columns_to_matrix(columns)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [leaf_ids, pa.array(tree.leaves).take(leaf_ids)], ["id", "path"]
        )

    labelled_df = points.withColumn("_leaf", find_leaf(*quoted(features)))
    return with_columns(
        labelled_df, {"cluster_id": "_leaf.id", "tree_path": "_leaf.path"}
    ).drop("_leaf")


def bisect_centroids(
    centres: DataFrame,
    n_groups: int = N_MACRO_CLUSTERS,
    features: Sequence[str] = XY,
    seed: int = SEED,
) -> DataFrame:
    """Map each ``cluster_id`` in a centroid table to a ``macro_id``, as a top-down alternative to ``single_link``.

    Centroids are weighted equally regardless of cluster size. Groups are numbered from 0 in order of
    their lowest cluster id. Small tables are split in memory using the same algorithm, with identical results.
    """
    require_group_count(n_groups, least=2)
    columns = centre_columns(features)
    centres = materialise(centres.select("cluster_id", *quoted(columns)))
    if (table := collect_if_small(centres)) is not None:
        require_points(table.num_rows, features)
        table = table.sort_by("cluster_id")
        positions = columns_to_matrix(table.columns[1:])
        leaf_ids = fit_tree(InMemoryPoints(positions), n_groups, seed).route(positions)
        _, first_indices, group_indices = np.unique(
            leaf_ids, return_index=True, return_inverse=True
        )
        macro_ids = first_indices.argsort().argsort()[group_indices].astype(np.int32)
        return create_local_df(
            centres.sparkSession,
            {"cluster_id": table["cluster_id"], "macro_id": macro_ids},
        )
    split_df = bisect_points(
        centres.withColumnRenamed("cluster_id", "member"), columns, n_groups, seed
    )
    ranks_df = number_rows(
        aggregate(split_df, ["tree_path"], {"lowest": "min(member)"}),
        ["lowest"],
        "position",
    )
    ranked_df = lookup_join(split_df, ranks_df, ["tree_path"])
    return ranked_df.selectExpr("member AS cluster_id", "int(position - 1) AS macro_id")


def fit_tree(
    blocks: Blocks, n_leaves: int, seed: int, stop: StoppingCriteria = FULL_FIT
) -> SplitTree:
    """Fit a tree of 2-means splits on the full dataset, with no empty leaves.

    The tree is initialised from a sketch of the points. Each pass then updates the centres of all splits
    at once, until convergence or a limit of ``stop.max_steps`` iterations per tree level. A split with
    an empty child is pruned, and another leaf is split instead.
    """
    sketch = blocks.sketch(sketch_size(n_leaves))
    tree = SplitTree({}).grown(sketch.points, sketch.weights, n_leaves, seed)
    prev_tree = None
    for iteration in count(1):
        totals = blocks.total(partial(_compute_leaf_stats, tree, prev_tree)).reshape(
            len(tree.leaves), -1
        )
        n_changed = totals[:, 0].sum()
        leaf_stats = totals[:, 1:]
        counts = totals[:, 1]
        if not counts.all():
            tree = tree.pruned(counts).grown(
                sketch.points, sketch.weights, n_leaves, seed
            )
            prev_tree = None
            continue
        updated_tree = tree.recentred(leaf_stats)
        max_move = tree.max_move(updated_tree)
        depth = max(map(len, tree.leaves))
        if iteration >= stop.max_steps * depth or stop.has_converged(
            max_move, n_changed / counts.sum()
        ):
            return tree
        tree, prev_tree = updated_tree, tree if stop.watches_labels(max_move) else None


def _compute_leaf_stats(
    tree: SplitTree, earlier: SplitTree | None, points: np.ndarray
) -> np.ndarray:
    """Return each leaf's count of newly assigned points (all, if ``earlier`` is None) and its ``tally`` aggregates."""
    leaf_ids = tree.route(points)
    n_leaves = len(tree.leaves)
    changed_ids = (
        leaf_ids if earlier is None else leaf_ids[leaf_ids != earlier.route(points)]
    )
    return np.column_stack(
        [
            np.bincount(changed_ids, minlength=n_leaves),
            tally(points, leaf_ids, n_leaves),
        ]
    )
