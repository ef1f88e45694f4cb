"""Validation and cleaning of raw rows before clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from strayscope.functions.expressions import is_finite, quote, quoted, with_columns
from strayscope.functions.parsing import parse_csv_fields, parse_decimal, is_blank
from strayscope.settings import XY
from strayscope.sources.workspace import materialize


def require_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``features`` are distinct numeric columns of ``df``."""
    if isinstance(features, str) or not features or len(set(features)) < len(features):
        raise ValueError(
            f"features must be a list of distinct column names, got {features!r}"
        )
    column_types = {field.name: field.dataType for field in df.schema}
    if missing := [name for name in features if name not in column_types]:
        raise ValueError(
            f"missing feature columns {missing}; the table has {list(column_types)}"
        )
    if non_numeric := [
        name for name in features if not isinstance(column_types[name], NumericType)
    ]:
        raise ValueError(f"the feature columns {non_numeric} are not numeric")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all columns). Infinite values are kept."""
    return df.dropna(how="any", subset=quoted(columns or df.columns))


def filter_finite(df: DataFrame, features: Sequence[str] = XY) -> DataFrame:
    """Filter out rows with a null, NaN or infinite feature, which cannot be clustered."""
    require_numeric(df, features)
    return df.where(is_finite(*features))


def coerce_numeric(df: DataFrame, columns: Sequence[str] = XY) -> DataFrame:
    """Cast string columns to doubles. Values that are not finite decimal numbers become null."""
    parsed_df = with_columns(df, {name: parse_decimal(name) for name in columns})
    return with_columns(
        parsed_df,
        {name: f"IF({is_finite(name)}, {quote(name)}, NULL)" for name in columns},
    )


def assemble(
    df: DataFrame, features: Sequence[str], output_column: str = "features"
) -> DataFrame:
    """Assemble the features of each finite row into an array. Use ``array_to_vector`` to get an MLlib vector."""
    elements_sql = ", ".join(f"double({feature})" for feature in quoted(features))
    return with_columns(
        filter_finite(df, features), {output_column: f"array({elements_sql})"}
    )


def with_row_ids(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Add a unique non-negative 64-bit id to every row, including duplicates, without a shuffle.

    The result is materialised so that ids are stable across reads.
    """
    return materialize(
        df.selectExpr(f"monotonically_increasing_id() AS {quote(id_column)}", "*")
    )


def validate_lines(lines_df: DataFrame, column: str = "line_text") -> DataFrame:
    """Parse CSV lines, adding ``status`` and, for ``ok`` rows, numeric ``x`` and ``y`` values.

    Invalid rows get the first matching status: ``blank``, ``incomplete`` (one of the first two
    fields is missing or empty) or ``not_numeric``.
    """
    fields_df = lines_df.withColumn("_fields", parse_csv_fields(column)).select(
        "*", "_fields.*"
    )
    parsed_df = coerce_numeric(with_columns(fields_df, {"x": "x_text", "y": "y_text"}))
    status = f"""CASE
        WHEN x IS NOT NULL AND y IS NOT NULL THEN 'ok'
        WHEN {is_blank(column)} THEN 'blank'
        WHEN coalesce(trim(x_text), '') = '' OR coalesce(trim(y_text), '') = '' THEN 'incomplete'
        ELSE 'not_numeric' END"""
    return parsed_df.selectExpr(
        *quoted(lines_df.columns),
        f"{status} AS status",
        "IF(y IS NULL, NULL, x) AS x",
        "IF(x IS NULL, NULL, y) AS y",
    )
