"""Sampling of training points and selection of initial centres."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayscope.functions.expressions import (
    aggregate,
    double,
    add_prefix,
    quote,
    quoted,
    with_columns,
)
from strayscope.kernels.distances import columns_to_matrix
from strayscope.kernels.means import farthest_first
from strayscope.operators.kmeans import fit_kmeans
from strayscope.operators.lookup import collect_if_small
from strayscope.operators.nearest import assign_clusters
from strayscope.operators.scaling import compute_bounds_and_count, require_points
from strayscope.settings import N_MICRO_CLUSTERS, SEED, SMALL_TABLE_ROWS, XY

_INITIAL_GRID_SIDE = 64.0
_GRID_REFINEMENT_FACTOR = 4.0


def random_sample(
    df: DataFrame, key: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample rows with probability ``fraction``. Hashing the unique ``key`` keeps retries deterministic."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, got {fraction}")
    return df.where(
        f"shiftrightunsigned(xxhash64({quote(key)}, {seed}), 11) < {round(fraction * 2**53)}"
    )


def cluster_by_sample(
    points: DataFrame,
    key: str,
    features: Sequence[str] = XY,
    k: int = N_MICRO_CLUSTERS,
    fraction: float = 0.1,
    min_sample_size: int = 10_000,
    seed: int = SEED,
) -> tuple[DataFrame, int]:
    """Fit k-means on a random sample and assign every point to a cluster.

    ``fraction`` is increased if needed to sample about ``min_sample_size`` points.
    Returns all points, scaled by the full dataset's bounds and with a ``cluster_id``, and the sample size.
    """
    bounds, n_points = compute_bounds_and_count(points, features)
    require_points(n_points, features)
    scaled = bounds.scale(points)
    fit = fit_kmeans(
        random_sample(
            scaled, key, min(1.0, max(fraction, min_sample_size / n_points)), seed
        ),
        features,
        k,
        seed,
    )
    return assign_clusters(scaled, fit.means, features), int(fit.counts.sum())


def select_initial_centres(
    points: DataFrame, key: str, k: int = N_MICRO_CLUSTERS, features: Sequence[str] = XY
) -> DataFrame:
    """Select ``k`` well-spread 2D points as initial centres, with ``centre_id`` assigned in ``key`` order.

    After min-max scaling, each point's distance to its nearest centre is at most three times the
    minimum separation between centres. The point with the smallest key in each grid cell is a
    candidate, and centres are selected from the candidates by farthest-first traversal. Every
    candidate is then within the minimum separation of a centre, so the bound holds once no cell's
    points are more than twice that apart. Until then the grid is refined; all points then lie
    within a few cells of a centre, so the number of candidates stays proportional to ``k``.
    """
    if len(features) != 2 or k < 1:
        raise ValueError("spreading points takes two features and at least one pick")
    bounds, n_points = compute_bounds_and_count(points, features)
    if not n_points:
        return points.selectExpr("0L AS centre_id", *quoted([key, *features]))
    scaled_cols = add_prefix("_scaled_", features)
    cell_cols = add_prefix("_cell_", features)
    scaled = bounds.scale(points, "_scaled_")
    cell_aggs = {key: f"min({quote(key)})"} | {
        name: f"min_by({quote(name)}, {quote(key)})"
        for name in [*features, *scaled_cols]
    }
    cell_aggs["_sq_width"] = " + ".join(
        f"pow(max({name}) - min({name}), 2)" for name in quoted(scaled_cols)
    )

    grid_side = _INITIAL_GRID_SIDE
    while True:
        cell_exprs = {
            cell: f"rint({quote(name)} * {double(grid_side)})"
            for cell, name in zip(cell_cols, scaled_cols, strict=True)
        }
        candidates = collect_if_small(
            aggregate(with_columns(scaled, cell_exprs), cell_cols, cell_aggs)
        )
        if candidates is None:
            raise ValueError(
                f"{k} picks need more offers than a small table has; raise {SMALL_TABLE_ROWS.key}"
            )
        candidates = candidates.sort_by(key)
        indices, sq_separation = farthest_first(
            columns_to_matrix(candidates[name] for name in scaled_cols), k
        )
        max_sq_width = candidates["_sq_width"].to_numpy().max()
        if max_sq_width == 0 or (
            len(indices) == k and max_sq_width < 4 * sq_separation
        ):
            break
        grid_side = _GRID_REFINEMENT_FACTOR * max(grid_side, 1 / np.sqrt(max_sq_width))
    centres = candidates.take(sorted(indices)).select([key, *features])
    return points.sparkSession.createDataFrame(
        centres.add_column(0, "centre_id", pa.array(np.arange(len(indices))))
    )
