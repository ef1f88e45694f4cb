"""Exact medians for groups of any size, and median-based outlier detection.

Spark's built-in ``median`` holds all of a group's values in one task, so it is only used for groups of
bounded size. For larger groups, one pass brackets the median with a quantile sketch. The next counts
the values below, within and above the bracket, which nearly always finds the median. If too many lie
within, they are counted in equal-width buckets and the search narrows to one. Only counts are shuffled.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from strayscope.functions.expressions import (
    aggregate,
    double,
    quoted,
    sq_distance,
    with_columns,
)
from strayscope.kernels.means import SPREAD_EPSILON
from strayscope.operators.centroids import centre_columns
from strayscope.operators.lookup import apply_by_group_size, lookup_join, materialise
from strayscope.operators.outliers import validate_threshold
from strayscope.settings import CLUSTER_KEYS, GROUP_ROWS, N_STDEV, XY
from strayscope.sources.workspace import cached

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed data.
MAD_TO_STDEV = 1.4826

_MAX_BUCKETS = 4096

# These two quantiles bracket the median, since the sketch's relative rank error is at most 1/10000.
_MEDIAN_BRACKET_EXPR = "percentile_approx(_value, array(0.4997, 0.5003), 10000)"


def exact_medians(
    df: DataFrame, columns: Sequence[str], aliases: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute per-group medians of ``columns``, named by ``aliases``. Even counts average the two middle values."""
    elements_sql = ", ".join(f"double({name})" for name in quoted(columns))
    values_df = df.selectExpr(
        *quoted(keys), f"posexplode(array({elements_sql})) AS (_column, _value)"
    )
    search_keys = [*keys, "_column"]
    brackets_df = aggregate(
        values_df,
        search_keys,
        {
            "_n": "ceil(count(*) * 0.0008D)",
            "_low": "min(_value)",
            "_high": "max(_value)",
            "_bracket": _MEDIAN_BRACKET_EXPR,
            "_first_rank": "(count(*) + 1) DIV 2",
            "_last_rank": "count(*) DIV 2 + 1",
        },
    )
    resolved_dfs = []
    while not resolved_dfs or not brackets_df.isEmpty():
        narrowed_df = materialise(
            _narrow_median_brackets(values_df, brackets_df, search_keys)
        )
        resolved_dfs.append(narrowed_df.where("_median IS NOT NULL"))
        brackets_df = narrowed_df.where("_median IS NULL").drop("_median")
    median_exprs = {
        name: f"max(IF(_column = {i}, _median, NULL))" for i, name in enumerate(aliases)
    }
    return materialise(
        aggregate(reduce(lambda acc, x: acc.union(x), resolved_dfs), keys, median_exprs)
    )


def flag_outliers_by_median(
    points: DataFrame,
    features: Sequence[str] = XY,
    keys: Sequence[str] = CLUSTER_KEYS,
    n_stdev: float = N_STDEV,
) -> DataFrame:
    """Add ``sq_dist`` and ``outlier`` using medians instead of means, so extreme points cannot mask other outliers."""
    validate_threshold(n_stdev)
    centre_cols = centre_columns(features)
    stdev = f"({double(MAD_TO_STDEV)} * _mad)"
    is_outlier = f"{stdev} > {double(SPREAD_EPSILON)} * _typical AND sq_dist > _typical + {double(n_stdev)} * {stdev}"

    def with_window_medians(
        df: DataFrame, columns: Sequence[str], aliases: Sequence[str]
    ) -> DataFrame:
        window = f"OVER (PARTITION BY {', '.join(quoted(keys))})"
        median_exprs = [
            f"median(double({column})) {window}" for column in quoted(columns)
        ]
        return with_columns(df, dict(zip(aliases, median_exprs, strict=True)))

    def flag_groups(
        df: DataFrame, with_medians: Callable[..., DataFrame] = with_window_medians
    ) -> DataFrame:
        input_cols = quoted(df.columns)
        df = with_columns(
            with_medians(df, features, centre_cols),
            {"sq_dist": sq_distance(features, centre_cols)},
        )
        df = with_columns(
            with_medians(df, ["sq_dist"], ["_typical"]),
            {"_deviation": "abs(sq_dist - _typical)"},
        )
        df = with_medians(df, ["_deviation"], ["_mad"])
        return df.selectExpr(*input_cols, "sq_dist", f"int({is_outlier}) AS outlier")

    def flag_large_groups(df: DataFrame) -> DataFrame:
        """Compute medians on a cached copy of the coordinates, then join them to the full rows to flag outliers."""
        median_cache = {}

        def with_distributed_medians(
            df: DataFrame, columns: Sequence[str], aliases: Sequence[str]
        ) -> DataFrame:
            if aliases[0] not in median_cache:
                median_cache[aliases[0]] = exact_medians(df, columns, aliases, keys)
            return lookup_join(df, median_cache[aliases[0]], keys)

        with cached(df.select(*quoted([*keys, *features]))) as coords_df:
            flag_groups(coords_df, with_distributed_medians)
        return flag_groups(df, with_distributed_medians)

    return apply_by_group_size(
        points, keys, bounded=flag_groups, large=flag_large_groups
    )


def _narrow_median_brackets(
    values_df: DataFrame, brackets_df: DataFrame, keys: list[str]
) -> DataFrame:
    """In one pass, resolve each bracket to a ``_median`` or narrow it to the bucket containing both middle ranks.

    If the bracket's value count ``_n`` is small, each value gets its own bucket. If the middle ranks fall
    in different buckets, their values are the maximum of the first and the minimum of the second.
    """
    max_rows = GROUP_ROWS.of(values_df.sparkSession)
    # Clipping keeps the differences finite; it only coarsens the outermost buckets.
    value, low, high = (
        f"least(greatest({name}, -1e307), 1e307)" for name in ("_value", "_from", "_to")
    )
    bucket_index = (
        f"rint(({value} - {low}) / ({high} - {low}) * {min(max_rows, _MAX_BUCKETS)})"
    )
    bucket_expr = f"""CASE WHEN _value < _from THEN double('-inf') WHEN _value > _to THEN double('inf')
        WHEN _n <= {max_rows} OR {low} = {high} THEN _value ELSE {bucket_index} END"""
    brackets_df = with_columns(
        brackets_df, {"_from": "_bracket[0]", "_to": "_bracket[1]"}
    ).drop("_bracket")
    in_range_df = lookup_join(values_df, brackets_df, keys).where(
        "_value BETWEEN _low AND _high"
    )
    buckets_df = aggregate(
        with_columns(in_range_df, {"_bucket": bucket_expr}),
        [*keys, "_bucket"],
        {
            "_n": "count(*)",
            "_low": "min(_value)",
            "_high": "max(_value)",
            "_first_rank": "first(_first_rank)",
            "_last_rank": "first(_last_rank)",
        },
    )
    offset = f"sum(_n) OVER (PARTITION BY {', '.join(quoted(keys))} ORDER BY _bucket ROWS UNBOUNDED PRECEDING) - _n"
    mid_df = with_columns(buckets_df, {"_before": offset}).where(
        "_before < _last_rank AND _before + _n >= _first_rank"
    )
    return aggregate(
        mid_df,
        keys,
        {
            "_n": "sum(_n)",
            "_low": "min(_low)",
            "_high": "max(_high)",
            "_bracket": "array(min(_low), max(_high))",
            "_first_rank": "max(_first_rank - _before)",
            "_last_rank": "max(_last_rank - _before)",
            "_median": """CASE WHEN count(*) = 2 THEN min(_high) / 2 + max(_low) / 2
                WHEN min(_low) = max(_high) THEN min(_low) END""",
        },
    )
