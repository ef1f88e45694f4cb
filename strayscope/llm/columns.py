"""Column expressions and joins shared by several operators. All use built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from strayscope.functions.expressions import quote
from strayscope.settings import SMALL_TABLE_ROWS
from strayscope.sources.workspace import materialize


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains a dot."""
    return col(quote(name))


def text_column(name: str) -> Column:
    """Cast a column to string. Null becomes an empty string and invalid UTF-8 becomes the replacement character."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a join key from the id and a content hash, shared by exact duplicates. Unlike a bare id, it is null-safe."""
    digest = xxhash64(
        *[
            expr
            for name in content_cols
            for expr in (column(name).isNull(), column(name))
        ]
    )
    return struct(column(id_col).alias("id"), digest.alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_on_key(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, strategy: str = "merge"
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` and add its other columns, which are null for unmatched rows."""
    value_cols = [name for name in lookup_df.columns if name != "key"]
    struct_col = unique_column_name(df, "_facts")
    joined_df = df.join(
        lookup_df.select(struct("*").alias(struct_col)).hint(strategy),
        join_key == col(struct_col)["key"],
        "left",
    )
    return joined_df.withColumns(
        {name: col(struct_col)[name] for name in value_cols}
    ).drop(struct_col)


def left_join_sparse(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Apply ``left_join_on_key`` with a fixed-width lookup table that usually matches few rows.

    The lookup table is materialized once and counted. If it is small, it is broadcast to avoid
    shuffling ``df`` and its text columns.
    """
    lookup_df = materialize(lookup_df)
    is_small = lookup_df.count() <= SMALL_TABLE_ROWS.of(df.sparkSession)
    return left_join_on_key(
        df, join_key, lookup_df, "broadcast" if is_small else "merge"
    )
