"""Reports on pairwise centroid distances. Linkage builds a spanning tree and does not depend on these.

Only centroids are used, never the underlying points.
"""

from collections.abc import Iterator, Sequence
from math import ceil, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from strayscope.functions.expressions import (
    aggregate,
    add_prefix,
    quote,
    quoted,
    sq_distance,
    with_columns,
)
from strayscope.kernels.distances import (
    columns_to_matrix,
    find_nearest_centres,
    sq_distances,
)
from strayscope.operators.centroids import centre_columns
from strayscope.operators.lookup import lookup_join, materialise, repartition_by_key
from strayscope.operators.ranking import number_rows
from strayscope.settings import LINK_BLOCK_ROWS, XY
from strayscope.sources.workspace import materialize

_TILE = ["_row", "_column"]
_GROUPS = ["group_a", "group_b"]
_LINK = pa.struct(
    {"sq_dist": pa.float64(), "cluster_a": pa.int64(), "cluster_b": pa.int64()}
)


def distance_matrix(centres: DataFrame, features: Sequence[str] = XY) -> DataFrame:
    """Compute the squared centroid distance ``sq_dist`` for every pair with ``cluster_a < cluster_b``."""
    columns = centre_columns(features)
    return _self_join_unique_pairs(
        centres.select("cluster_id", *quoted(columns)), "cluster_id"
    ).selectExpr(
        "least(a_cluster_id, b_cluster_id) AS cluster_a",
        "greatest(a_cluster_id, b_cluster_id) AS cluster_b",
        f"{sq_distance(add_prefix('a_', columns), add_prefix('b_', columns))} AS sq_dist",
    )


def rank_group_gaps(centres: DataFrame, features: Sequence[str] = XY) -> DataFrame:
    """Rank pairs of groups by the distance between their nearest centroids. Requires a ``group_id`` column.

    Each group is partitioned into compact blocks. A block pair is pruned if the distance between its
    bounding boxes exceeds the best upper bound, computed from one representative centroid per block.
    """

    def find_nearest_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                _nearest_pair(a.values, b.values)
                for a, b in zip(batch["a"], batch["b"], strict=True)
            ]
            yield batch.select(_GROUPS).append_column("link", pa.array(links, _LINK))

    blocks = _build_compact_blocks(centres, centre_columns(features))
    pairs_df = promising_block_pairs(blocks, centre_columns(features))
    for side in "ab":
        pairs_df = pairs_df.join(
            blocks.selectExpr(f"block AS block_{side}", f"members AS {side}"),
            f"block_{side}",
        )
    schema = "group_a bigint, group_b bigint, link struct<sq_dist: double, cluster_a: bigint, cluster_b: bigint>"
    nearest_df = aggregate(
        pairs_df.mapInArrow(find_nearest_pairs, schema), _GROUPS, {"link": "min(link)"}
    )
    gaps_df = materialise(
        nearest_df.select(*_GROUPS, "link.cluster_a", "link.cluster_b", "link.sq_dist")
    )
    return with_columns(
        number_rows(gaps_df, ["sq_dist", *_GROUPS], "pair_rank"),
        {"pair_rank": "int(pair_rank)"},
    )


def promising_block_pairs(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the candidate block pairs that may contain the nearest centroids for each ``group_a < group_b``."""
    axis_gaps = [
        f"greatest(a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}], 0D)"
        for i in range(len(columns))
    ]
    box_pairs_df = _self_join_unique_pairs(blocks.drop("members"), "block").where(
        "a_group_id != b_group_id"
    )
    pairs_df = box_pairs_df.selectExpr(
        "least(a_group_id, b_group_id) AS group_a",
        "greatest(a_group_id, b_group_id) AS group_b",
        "IF(a_group_id < b_group_id, a_block, b_block) AS block_a",
        "IF(a_group_id < b_group_id, b_block, a_block) AS block_b",
        f"{' + '.join(f'{gap} * {gap}' for gap in axis_gaps)} AS at_least",
        f"{sq_distance(add_prefix('a_', columns), add_prefix('b_', columns))} AS known",
    )
    bounds = aggregate(pairs_df, _GROUPS, {"best_known": "min(known)"})
    return (
        lookup_join(pairs_df, bounds, _GROUPS)
        .where("at_least <= best_known")
        .select(*_GROUPS, "block_a", "block_b")
    )


def _build_compact_blocks(centres: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``block``: id-sorted ``members``, bounding box (``low``, ``high``) and first centroid."""
    axes = quoted(columns)
    centres = materialise(
        centres.selectExpr(
            "bigint(cluster_id) AS cluster_id", "bigint(group_id) AS group_id", *axes
        )
    )
    block_rows = LINK_BLOCK_ROWS.of(centres.sparkSession)
    strips_df = centres.repartitionByRange(
        max(ceil(sqrt(centres.count() / block_rows)), 1), axes[0], "cluster_id"
    )
    chunk = f"(row_number() OVER (PARTITION BY group_id, _strip ORDER BY {axes[-1]}, cluster_id) - 1) DIV {block_rows}"
    chunked_df = strips_df.selectExpr("*", "spark_partition_id() AS _strip").selectExpr(
        "*", f"{chunk} AS _run"
    )
    aggs = {
        "block": "min(cluster_id)",
        "members": f"sort_array(collect_list(struct(cluster_id, {', '.join(axes)})))",
        "low": f"array({', '.join(f'min({axis})' for axis in axes)})",
        "high": f"array({', '.join(f'max({axis})' for axis in axes)})",
        **{name: f"min_by({quote(name)}, cluster_id)" for name in columns},
    }
    return materialize(
        aggregate(chunked_df, ["group_id", "_strip", "_run"], aggs).drop(
            "_strip", "_run"
        )
    )


def _nearest_pair(
    left: pa.StructArray, right: pa.StructArray
) -> tuple[float, int, int]:
    (a_ids, *a_axes), (b_ids, *b_axes) = left.flatten(), right.flatten()
    a_points = columns_to_matrix(a_axes)
    b_points = columns_to_matrix(b_axes)
    nearest_indices = find_nearest_centres(a_points, b_points)
    sq_dist = sq_distances(a_points, b_points[nearest_indices])
    a_index = sq_dist.argmin()
    return (
        sq_dist[a_index],
        a_ids[a_index].as_py(),
        b_ids[nearest_indices[a_index]].as_py(),
    )


def _self_join_unique_pairs(df: DataFrame, key: str) -> DataFrame:
    """Return all unordered row pairs, prefixed ``a_`` and ``b_``, by joining an upper triangle of bounded tiles."""
    df = materialise(df)
    n_blocks = max(1, ceil(df.count() / LINK_BLOCK_ROWS.of(df.sparkSession)))

    def build_join_side(prefix: str, axis: str, explode_expr: str) -> DataFrame:
        side_df = df.toDF(*add_prefix(prefix, df.columns))
        tiled = side_df.selectExpr(
            "*", f"pmod(hash({prefix}{key}), {n_blocks}) AS {axis}"
        ).selectExpr("*", explode_expr)
        return repartition_by_key(tiled, _TILE)

    left = build_join_side(
        "a_", "_row", f"explode(sequence(_row, {n_blocks - 1})) AS _column"
    )
    right = build_join_side("b_", "_column", "explode(sequence(0, _column)) AS _row")
    # Without a hint, Spark would choose the join strategy from each side's size before the explode.
    right = right.hint("broadcast" if n_blocks == 1 else "merge")
    return left.join(right, _TILE).where(f"_row < _column OR a_{key} < b_{key}")
