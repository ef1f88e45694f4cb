"""Iterative outlier removal, which detects outliers masked by more extreme ones.

Clusters are processed independently. Each bounded-size cluster is trimmed to convergence in a single
task. Larger clusters stay distributed across executors and are trimmed by repeated aggregations.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from strayscope.functions.expressions import quoted
from strayscope.kernels.distances import columns_to_matrix
from strayscope.kernels.means import outlier_mask
from strayscope.operators.centroids import centre_columns
from strayscope.operators.lookup import apply_by_group_size, lookup_join, materialise
from strayscope.operators.outliers import (
    distance_stats,
    is_outlier_expr,
    validate_threshold,
    sq_dist_limit,
)
from strayscope.settings import CLUSTER_KEYS, N_STDEV, XY
from strayscope.sources.workspace import scratch_tables


def trim_outliers(
    points: DataFrame, features: Sequence[str] = XY, n_stdev: float = N_STDEV
) -> DataFrame:
    """Trim outliers until none remain. Adds ``removed_in``: the 1-based removal iteration, or null for inliers."""
    validate_threshold(n_stdev)
    return apply_by_group_size(
        points,
        CLUSTER_KEYS,
        bounded=lambda df: _trim_in_memory(df, features, n_stdev),
        large=lambda df: _trim_by_aggregates(df, features, n_stdev),
    )


def _trim_in_memory(
    points: DataFrame, features: Sequence[str], n_stdev: float
) -> DataFrame:
    def trim_cluster(cluster: pa.Table) -> pa.Table:
        positions = columns_to_matrix(cluster[name] for name in features)
        removed_in = np.zeros(cluster.num_rows, dtype=np.int32)
        for iteration in count(1):
            remaining = np.flatnonzero(removed_in == 0)
            outliers = remaining[
                outlier_mask(positions[remaining], np.zeros_like(remaining), n_stdev)
            ]
            if not len(outliers):
                return cluster.append_column(
                    "removed_in", pa.array(removed_in, mask=removed_in == 0)
                )
            removed_in[outliers] = iteration

    schema = StructType([*points.schema, StructField("removed_in", IntegerType())])
    return points.groupBy(*CLUSTER_KEYS).applyInArrow(trim_cluster, schema)


def _trim_by_aggregates(
    points: DataFrame, features: Sequence[str], n_stdev: float
) -> DataFrame:
    """Trim large clusters with repeated aggregations, without shuffling the points.

    Each iteration produces an outlier fence (a centre and a squared-distance limit), and a point is
    removed by the first fence it falls outside. Only the per-cluster fence lists change between
    iterations. A new fence nearly always lies within the previous ones, making them non-binding, so
    each point is usually checked against one fence. Iterations read a scratch copy of the coordinates,
    which is rewritten without the converged clusters whenever they make up at least half of it.
    """
    limit_idx = len(features)
    feature_cols = quoted(features)
    new_centre = [f"_new[{axis}]" for axis in range(limit_idx)]
    is_binding = f"sqrt({_sq_dist(new_centre, 'fence')}) + sqrt(_new[{limit_idx}]) > sqrt(fence[{limit_idx}]) * (1 - 1e-9)"

    def compute_fences(remaining: DataFrame) -> DataFrame:
        stats = distance_stats(remaining, features, also={"_farthest": "max(sq_dist)"})
        fence = f"array({', '.join(quoted(centre_columns(features)))}, {sq_dist_limit(n_stdev)})"
        return stats.where(is_outlier_expr(n_stdev, "_farthest")).selectExpr(
            *CLUSTER_KEYS, "n_points", f"{fence} AS _new"
        )

    def is_removed_expr(n_binding: int) -> str:
        fences = [f"get(_binding, {i})" for i in range(n_binding)]
        return f"({' OR '.join(f'{_sq_dist(feature_cols, fence)} > {fence}[{limit_idx}]' for fence in fences)}) IS TRUE"

    init_exprs = [
        "n_points",
        "array(_new) AS _fences",
        "array(_new) AS _binding",
        "true AS _goes_on",
    ]
    update_exprs = [
        "coalesce(n_points, _n_before) AS n_points",
        "IF(_new IS NULL, _fences, _fences || array(_new)) AS _fences",
        f"IF(_new IS NULL, _binding, filter(_binding, fence -> {is_binding}) || array(_new)) AS _binding",
        "_new IS NOT NULL AS _goes_on",
    ]
    with scratch_tables(points.sparkSession) as write_scratch:
        staged = write_scratch(points.select(*CLUSTER_KEYS, *feature_cols))
        state, n_staged, max_binding = (
            materialise(compute_fences(staged).selectExpr(*CLUSTER_KEYS, *init_exprs)),
            staged.count(),
            1,
        )
        while True:
            active = state.where("_goes_on").select(
                *CLUSTER_KEYS, "n_points", "_binding"
            )
            n_binding, n_active = active.selectExpr(
                "max(size(_binding))", "sum(n_points)"
            ).first()
            if not n_binding:
                break
            if 2 * n_active <= n_staged:
                staged = write_scratch(
                    lookup_join(staged, active, CLUSTER_KEYS, "left_semi")
                )
                n_staged = n_active
            max_binding = max(max_binding, n_binding)
            new_fences = compute_fences(
                lookup_join(staged, active, CLUSTER_KEYS).where(
                    f"NOT ({is_removed_expr(n_binding)})"
                )
            )
            joined = lookup_join(
                state.withColumnRenamed("n_points", "_n_before"),
                new_fences,
                CLUSTER_KEYS,
                "left",
            )
            state = materialise(joined.selectExpr(*CLUSTER_KEYS, *update_exprs))

    # Join the full fence history only to removed points, to find the first fence each one exceeded.
    with_binding = lookup_join(
        points, state.select(*CLUSTER_KEYS, "_binding"), CLUSTER_KEYS, "left"
    )
    flagged = with_binding.selectExpr(
        "*", f"IF({is_removed_expr(max_binding)}, cluster_id, NULL) AS _removed_from"
    )
    with_history = lookup_join(
        flagged,
        state.selectExpr("cluster_id AS _removed_from", "_fences"),
        ["_removed_from"],
        "left",
    )
    exceeded_expr = f"transform(_fences, fence -> {_sq_dist(feature_cols, 'fence')} > fence[{limit_idx}])"
    return with_history.selectExpr(
        *quoted(points.columns),
        f"int(array_position({exceeded_expr}, true)) AS removed_in",
    )


def _sq_dist(position: Sequence[str], fence: str) -> str:
    """Return SQL for the squared distance to the centre of ``fence``, an array of ``[*centre, limit]``."""
    diffs = [f"({value} - {fence}[{axis}])" for axis, value in enumerate(position)]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
