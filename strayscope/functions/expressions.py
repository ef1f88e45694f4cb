"""Numeric expressions over any list of features.

Expressions are SQL strings for use with ``selectExpr``, ``where`` and ``expr``. This sends a whole formula
to the JVM in one Py4J call, whereas chained ``Column`` operators need several calls per term.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def add_prefix(prefix: str, names: Iterable[str]) -> list[str]:
    return [prefix + name for name in names]


def double(value: float) -> str:
    """Format a number as an SQL double with full precision."""
    return f"double('{float(value)!r}')"


def is_finite(*columns: str) -> str:
    """Build a predicate that is true if no column is null, NaN or infinite.

    Spark orders NaN above infinity, so two comparisons are enough, and both are pushed down to Parquet scans.
    """
    return " AND ".join(
        f"{name} > double('-inf') AND {name} < double('inf')"
        for name in quoted(columns)
    )


def sq_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Build the squared Euclidean distance between two lists of columns, summed in column order."""
    diffs = [
        f"(double({a}) - {b})" for a, b in zip(quoted(left), quoted(right), strict=True)
    ]
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def mean(column: str, weight: str | None = None) -> str:
    """Build a mean aggregate, clamped to the group's range so that the mean of identical values is exact."""
    name = quote(column)
    average = (
        f"try_divide(sum({name} * {weight}), sum({weight}))"
        if weight
        else f"avg(double({name}))"
    )
    return f"least(greatest({average}, min({name})), max({name}))"


def bin_index(column: str, low: float, high: float, n_bins: int) -> str:
    """Map a value to one of ``n_bins`` equal-width bins. The last includes ``high``; a zero range gives bin 0."""
    if n_bins < 1:
        raise ValueError(f"the number of bins must be at least 1, got {n_bins}")
    if low == high:
        return "0"
    fraction = f"({quote(column)} - {double(low)}) / {double(high - low)}"
    return f"int(least(floor({fraction} * {n_bins}), {n_bins - 1}))"


def with_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column name to SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in exprs.items()})


def aggregate(
    df: DataFrame, group_cols: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_cols`` and compute aggregates from a mapping of column name to SQL expression."""
    return df.groupBy(*quoted(group_cols)).agg(
        *[expr(f"{sql} AS {quote(name)}") for name, sql in exprs.items()]
    )
