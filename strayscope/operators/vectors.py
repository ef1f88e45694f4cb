"""Outlier detection on array columns, for data where one column per dimension would bloat the query plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strayscope.functions.expressions import (
    aggregate,
    double,
    mean,
    quote,
    quoted,
    with_columns,
)
from strayscope.operators.lookup import lookup_join, materialise
from strayscope.operators.outliers import (
    DISTANCE_STATS_AGGS,
    Z_SCORE_EXPR,
    is_outlier_expr,
)
from strayscope.settings import N_STDEV


def filter_finite_vectors(df: DataFrame, column: str, n_dims: int) -> DataFrame:
    """Keep the rows whose array has exactly ``n_dims`` elements, all finite."""
    vector = quote(column)
    # ``array_contains`` returns null, not false, if the array contains a null. Unlike ``forall`` it supports codegen.
    is_finite = f"array_max({vector}) < double('inf') AND NOT array_contains({vector}, float('-inf'))"
    return df.where(f"size({vector}) = {n_dims} AND {is_finite}")


def score_vectors(
    points: DataFrame, column: str, keys: Sequence[str], n_stdev: float = N_STDEV
) -> DataFrame:
    """Add ``sq_dist``, ``z_score`` and ``outlier`` to labelled vectors, with every dimension min-max scaled.

    Scaling is linear, so one pass over the raw values gives both the bounds and the centroids.
    """
    exploded = points.selectExpr(
        *quoted(keys),
        f"posexplode(CAST({quote(column)} AS array<double>)) AS (_axis, _value)",
    )
    axis_aggs = {"_mean": mean("_value"), "_low": "min(_value)", "_high": "max(_value)"}
    axis_stats = materialise(aggregate(exploded, [*keys, "_axis"], axis_aggs))
    ranges = sorted(
        aggregate(axis_stats, ["_axis"], {"span": "max(_high) - min(_low)"}).collect()
    )
    spans_expr = (
        f"array({', '.join(double(row.span or 1.0) for row in ranges) or '1D'})"
    )
    centres = materialise(
        aggregate(
            axis_stats,
            keys,
            {"_centre": "sort_array(collect_list(struct(_axis, _mean)))._mean"},
        )
    )

    diffs_expr = f"transform({quote(column)}, (value, axis) -> (value - _centre[axis]) / {spans_expr}[axis])"
    sq_dist_expr = f"aggregate({diffs_expr}, 0D, (total, gap) -> total + gap * gap)"
    distances = with_columns(
        lookup_join(points, centres, keys), {"sq_dist": sq_dist_expr}
    )
    return lookup_join(
        distances, aggregate(distances, keys, DISTANCE_STATS_AGGS), keys
    ).selectExpr(
        *quoted(points.columns),
        "sq_dist",
        f"{Z_SCORE_EXPR} AS z_score",
        f"int({is_outlier_expr(n_stdev)}) AS outlier",
    )
