"""Feature scaling, so that differences in units do not bias distances."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strayscope.functions.expressions import (
    double,
    is_finite,
    quote,
    quoted,
    with_columns,
)
from strayscope.operators.cleaning import require_numeric
from strayscope.operators.lookup import create_local_df
from strayscope.settings import XY


@dataclass(frozen=True)
class Bounds:
    """Per-feature minimum and maximum, which min-max scaling maps to 0 and 1."""

    ranges: Mapping[str, tuple[float, float]]

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str] = XY) -> "Bounds":
        """Load bounds from ``feature, min_value, max_value`` rows. Requires exactly one finite row per feature."""
        valid_df = table.where(table["feature"].isin(*features)).where(
            is_finite("min_value", "max_value")
        )
        rows = valid_df.take(len(features) + 1)
        if (found := sorted(row.feature for row in rows)) != sorted(features):
            raise ValueError(
                f"need one row of finite bounds for each of {list(features)}, found {found}"
            )
        ranges = {row.feature: (row.min_value, row.max_value) for row in rows}
        return cls({feature: ranges[feature] for feature in features})

    def to_table(self, spark: SparkSession) -> DataFrame:
        return _parameter_table(spark, self.ranges, "min_value", "max_value")

    @property
    def features(self) -> list[str]:
        return list(self.ranges)

    def scale(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Scale the features in place, or into new columns with a prefix. A constant feature becomes 0.5."""
        return with_columns(
            df,
            {
                prefix + name: _scale_expr(name, *bounds)
                for name, bounds in self.ranges.items()
            },
        )

    def unscale(self, df: DataFrame) -> DataFrame:
        """Convert scaled features back to their original units."""
        return with_columns(
            df,
            {
                name: _unscale_expr(name, *bounds)
                for name, bounds in self.ranges.items()
            },
        )

    def is_outside(self) -> str:
        """Return a SQL predicate that is true when any unscaled feature is out of bounds."""
        return " OR ".join(
            f"{quote(name)} < {double(low)} OR {quote(name)} > {double(high)}"
            for name, (low, high) in self.ranges.items()
        )


def compute_bounds_and_count(
    points: DataFrame, features: Sequence[str] = XY
) -> tuple[Bounds, int]:
    """Compute the bounds and row count of finite points in one pass. Empty input gives empty bounds."""
    require_numeric(points, features)
    range_exprs = [
        f"array(double(min({name})), double(max({name})))" for name in quoted(features)
    ]
    n_points, *ranges = points.selectExpr("count(*)", *range_exprs).first()
    return (
        Bounds(
            dict(zip(features, map(tuple, ranges), strict=True)) if n_points else {}
        ),
        n_points,
    )


def fit_bounds(points: DataFrame, features: Sequence[str] = XY) -> Bounds:
    """Compute the bounds of the training points. Raises ``ValueError`` if there are none."""
    bounds, n_points = compute_bounds_and_count(points, features)
    require_points(n_points, features)
    return bounds


def require_points(n_points: int, features: Sequence[str]) -> None:
    if not n_points:
        raise ValueError(
            f"no usable point: no row has finite values for all of {list(features)}"
        )


def normalize(
    points: DataFrame, features: Sequence[str] = XY
) -> tuple[DataFrame, Bounds]:
    """Min-max scale finite points to [0, 1] and return them with the fitted bounds."""
    bounds, _ = compute_bounds_and_count(points, features)
    return bounds.scale(_cast_to_double(points, features)), bounds


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with its finite, null and non-finite counts and finite range, in one pass."""
    require_numeric(df, features)

    def profile_expr(feature: str) -> str:
        name = quote(feature)
        finite_expr = f"IF({is_finite(feature)}, double({name}), NULL)"
        return f"""struct(
            count({finite_expr}) AS n_finite, count(*) - count({name}) AS n_null,
            count({name}) - count({finite_expr}) AS n_non_finite,
            min({finite_expr}) AS min_value, max({finite_expr}) AS max_value) AS {name}"""

    profiles = df.selectExpr(*map(profile_expr, features))
    return profiles.unpivot([], quoted(features), "feature", "profile").select(
        "feature", "profile.*"
    )


@dataclass(frozen=True)
class Moments:
    """Per-feature mean and sample standard deviation, used for standard scaling."""

    moments: Mapping[str, tuple[float, float]]

    def to_table(self, spark: SparkSession) -> DataFrame:
        return _parameter_table(spark, self.moments, "mean", "deviation")

    def scale(self, df: DataFrame) -> DataFrame:
        """Standardise the features. A constant feature becomes 0."""
        columns = {
            name: (
                f"({quote(name)} - {double(mean)}) / {double(stdev)}" if stdev else "0D"
            )
            for name, (mean, stdev) in self.moments.items()
        }
        return with_columns(df, columns)

    def unscale(self, df: DataFrame) -> DataFrame:
        columns = {
            name: f"{quote(name)} * {double(stdev)} + {double(mean)}"
            for name, (mean, stdev) in self.moments.items()
        }
        return with_columns(df, columns)


def standardize(
    points: DataFrame, features: Sequence[str] = XY
) -> tuple[DataFrame, Moments]:
    """Scale finite points to zero mean and unit sample variance and return them with the fitted moments."""
    require_numeric(points, features)
    points = _cast_to_double(points, features)
    moment_exprs = [
        f"IF(min({name}) = max({name}), array(min({name}), 0D), array(avg({name}), stddev_samp({name})))"
        for name in quoted(features)
    ]
    n_points, *stats = points.selectExpr("count(*)", *moment_exprs).first()
    moments = Moments(
        dict(zip(features, map(tuple, stats), strict=True)) if n_points else {}
    )
    return moments.scale(points), moments


def _scale_expr(feature: str, low: float, high: float) -> str:
    if low == high:
        return "0.5D"
    if math.isinf(high - low):
        return (
            f"({quote(feature)} / 2 - {double(low / 2)}) / {double(high / 2 - low / 2)}"
        )
    return f"({quote(feature)} - {double(low)}) / {double(high - low)}"


def _unscale_expr(feature: str, low: float, high: float) -> str:
    if math.isinf(high - low):
        return (
            f"({quote(feature)} * {double(high / 2 - low / 2)} + {double(low / 2)}) * 2"
        )
    return f"{quote(feature)} * {double(high - low)} + {double(low)}"


def _cast_to_double(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return with_columns(df, {name: f"double({quote(name)})" for name in features})


def _parameter_table(
    spark: SparkSession, params: Mapping[str, tuple[float, float]], *names: str
) -> DataFrame:
    columns = {
        name: pa.array([pair[i] for pair in params.values()], pa.float64())
        for i, name in enumerate(names)
    }
    return create_local_df(
        spark, {"feature": pa.array(list(params), pa.string()), **columns}
    )
