"""Preprocessing queries that clean rows, assign ids and scale features before clustering."""

from pyspark.sql import DataFrame, SparkSession

from strayscope.operators.cleaning import (
    assemble,
    drop_incomplete,
    filter_finite,
    with_row_ids,
)
from strayscope.operators.scaling import normalize, profile_features, standardize
from strayscope.plans import inputs
from strayscope.plans import sql_parts as sql
from strayscope.plans.inputs import WIDE_FEATURES
from strayscope.settings import XY
from strayscope.sources.stored import StoredTable
from strayscope.sources.tables import read_table
from strayscope.sources.workspace import new_scratch_path


def _format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(f=feature) for feature in WIDE_FEATURES)


_FINITE_WIDE_POINTS = (
    f"wide_points WHERE {_format_per_feature('isfinite({f}::DOUBLE)', ' AND ')}"
)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop wide points that have a null or NaN feature."""
    return drop_incomplete(read_table(spark, data_dir, "wide_points"), WIDE_FEATURES)


COMPLETE_ROWS_SQL = f"SELECT * FROM wide_points WHERE {_format_per_feature('NOT isnan({f}::DOUBLE)', ' AND ')}"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each wide point whose features are all finite."""
    return assemble(read_table(spark, data_dir, "wide_points"), WIDE_FEATURES).select(
        "point_id", "features"
    )


FEATURE_VECTORS_SQL = f"SELECT point_id, [{_format_per_feature('{f}::DOUBLE')}] AS features FROM {_FINITE_WIDE_POINTS}"


def add_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a unique id to every arrival, including exact duplicates, so that results can be traced to source rows."""
    return with_row_ids(
        read_table(spark, data_dir, "point_arrivals").select("arrival_id", *XY)
    )


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's finite range and its null and non-finite counts, as a check before scaling."""
    return profile_features(read_table(spark, data_dir, "wide_points"), WIDE_FEATURES)


FEATURE_BOUNDS_SQL = _format_per_feature(
    """SELECT '{f}' AS feature, count(*) FILTER (isfinite(v)) AS n_finite, count(*) - count(v) AS n_null,
        count(*) FILTER (NOT isfinite(v)) AS n_non_finite,
        min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value
    FROM (SELECT {f}::DOUBLE AS v FROM wide_points)""",
    " UNION ALL ",
)


def minmax_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the finite wide points to [0, 1] and save the ``bounds`` table for the inverse transform."""
    scaled, bounds = normalize(
        filter_finite(read_table(spark, data_dir, "wide_points"), WIDE_FEATURES),
        WIDE_FEATURES,
    )
    StoredTable(
        spark, f"{output_dir or new_scratch_path(spark, 'minmax')}/bounds"
    ).replace(bounds.to_table(spark))
    return scaled


_MINMAX_TEMPLATE = "coalesce(({f}::DOUBLE - min({f}) OVER ()) / nullif(max({f}::DOUBLE) OVER () - min({f}) OVER (), 0), 0.5)"
MINMAX_SCALED_SQL = f"SELECT point_id, {_format_per_feature(_MINMAX_TEMPLATE + ' AS {f}')} FROM {_FINITE_WIDE_POINTS}"


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the finite wide points to zero mean and unit variance, which suits long-tailed features.

    The ``moments`` table is saved for the inverse transform.
    """
    points = filter_finite(read_table(spark, data_dir, "wide_points"), WIDE_FEATURES)
    scaled, moments = standardize(points, WIDE_FEATURES)
    StoredTable(
        spark, f"{output_dir or new_scratch_path(spark, 'standard')}/moments"
    ).replace(moments.to_table(spark))
    return scaled


_STANDARDIZE_TEMPLATE = "if(min({f}) OVER () = max({f}) OVER (), 0, ({f} - avg({f}) OVER ()) / stddev_samp({f}) OVER ())"
STANDARDIZED_SQL = f"SELECT point_id, {_format_per_feature(_STANDARDIZE_TEMPLATE + ' AS {f}')} FROM {_FINITE_WIDE_POINTS}"


def minmax_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all clustered points, including invalid ones, back to original units."""
    return inputs.load_stored_bounds(spark, data_dir).unscale(
        read_table(spark, data_dir, "clustered_points")
    )


ORIGINAL_UNITS_SQL = sql.build_query(
    sql.BOUNDS_CTE,
    sql.unscaled_cte("restored", "clustered_points"),
    "SELECT * FROM restored",
)


def scale_with_stored_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale arrivals with the stored bounds of the clustered points and flag those that are out of range."""
    bounds = inputs.load_stored_bounds(spark, data_dir)
    flagged = inputs.arrivals(spark, data_dir).selectExpr(
        "arrival_id", *XY, f"{bounds.is_outside()} AS out_of_range"
    )
    return bounds.scale(flagged)


SCALED_ARRIVALS_SQL = sql.build_query(
    sql.BOUNDS_CTE,
    sql.ARRIVALS_CTE,
    """marked AS (
    SELECT arrival_id, x, y, (SELECT x < x_min OR x > x_max OR y < y_min OR y > y_max FROM bounds) AS out_of_range
    FROM arrivals)""",
    sql.scaled_cte("result", "marked"),
    "SELECT * FROM result",
)
