"""The data behind plots, reduced on the cluster to a size that can be drawn."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from strayscope.functions.expressions import (
    aggregate,
    bin_index,
    double,
    quote,
    quoted,
    with_columns,
)
from strayscope.operators.lookup import lookup_join
from strayscope.operators.outliers import score_outliers
from strayscope.operators.ranking import get_top_n_rows, number_rows
from strayscope.operators.scaling import Bounds, compute_bounds_and_count
from strayscope.settings import CLUSTER_KEYS, N_STDEV, SEED, XY
from strayscope.sources.workspace import materialize

_EMPTY_RANGE = (0.0, 0.0)


def histogram(rows: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Count a column in equal bins from its least to its greatest value. Empty bins give no row."""
    low, high = compute_bounds_and_count(rows, [column])[0].ranges.get(
        column, _EMPTY_RANGE
    )
    binned = rows.selectExpr(f"{bin_index(column, low, high, n_bins)} AS bin")

    def edge(index: str) -> str:
        return f"{double(low)} + {index} * {double(high - low)} / {n_bins}"

    counts = aggregate(binned, ["bin"], {"n_points": "count(*)"})
    return counts.selectExpr(
        "bin", f"{edge('bin')} AS lo", f"{edge('(bin + 1)')} AS hi", "n_points"
    )


def grid_counts(
    points: DataFrame,
    label: str,
    n_bins: int,
    features: Sequence[str] = XY,
    bounds: Bounds | None = None,
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """A scatter plot as ``n_points`` per label and grid cell (``<feature>_bin``), with further aggregates ``also``.

    The grid spans the points; pass their ``bounds`` if those are known or cheaper to get elsewhere.
    """
    ranges = (bounds or compute_bounds_and_count(points, features)[0]).ranges
    bins = {
        f"{name}_bin": bin_index(name, *ranges.get(name, _EMPTY_RANGE), n_bins)
        for name in features
    }
    return aggregate(
        with_columns(points, bins),
        [*bins, label],
        {"n_points": "count(*)", **(also or {})},
    )


def sample_for_plot(
    points: DataFrame,
    key: str,
    per_cluster: int,
    features: Sequence[str] = XY,
    n_stdev: float = N_STDEV,
    seed: int = SEED,
) -> DataFrame:
    """Every outlier, and a uniform draw of ``per_cluster`` other points from each cluster.

    ``weight`` is the number of points that a row stands for, and ``sample_no`` numbers each
    cluster's rows, outliers first. The draw takes the lowest hashes of the unique ``key``, so a
    retried task draws the same points.
    """
    columns = [*quoted(points.columns), "outlier"]
    scored = score_outliers(points, features, n_stdev=n_stdev).select(
        *columns, "n_points"
    )
    ordinary = scored.where("outlier = 0").selectExpr(
        "*", f"xxhash64({quote(key)}, {seed}) AS _ticket"
    )
    drawn = get_top_n_rows(
        ordinary, ["_ticket", key], per_cluster, "_draw", CLUSTER_KEYS
    ).drop("_ticket", "_draw")
    picks = materialize(
        scored.where("outlier = 1")
        .unionByName(drawn)
        .selectExpr("*", "1 - outlier AS _is_drawn")
    )
    weights = aggregate(
        picks,
        CLUSTER_KEYS,
        {"_weight": "try_divide(first(n_points) - sum(outlier), sum(_is_drawn))"},
    )
    numbered = lookup_join(
        number_rows(picks, ["_is_drawn", key], "sample_no", CLUSTER_KEYS),
        weights,
        CLUSTER_KEYS,
    )
    return numbered.selectExpr(
        *columns, "sample_no", "IF(outlier = 1, 1D, _weight) AS weight"
    )
