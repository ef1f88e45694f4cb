"""Row numbering and ranking within groups of any size."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from strayscope.functions.expressions import aggregate, quote, quoted, with_columns
from strayscope.operators.lookup import (
    collect_if_small,
    to_local_df_if_small,
    lookup_join,
)
from strayscope.sources.workspace import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending order of ``order_by``.

    A window would sort a whole group in one task. Instead, large tables are range-partitioned, and each
    partition is numbered independently and offset by the group's row count in the preceding partitions.
    """
    if by and (local_df := to_local_df_if_small(df)) is not None:
        return with_columns(
            local_df, {output_col: f"bigint(row_number() {_over_clause(by, order_by)})"}
        )
    if (
        not by
        and (table := collect_if_small(df.orderBy(*quoted(order_by)))) is not None
    ):
        numbered = table.append_column(
            output_col, pa.array(range(1, table.num_rows + 1), pa.int64())
        )
        return df.sparkSession.createDataFrame(
            numbered, df.schema.toNullable().add(output_col, "long")
        )
    # ``_stretch`` identifies one group within one range partition. Using a struct makes the join key null-safe.
    join_key_expr = f"struct({', '.join([*quoted(by), 'spark_partition_id() AS _range'])}) AS _stretch"
    partitioned = materialize(
        df.repartitionByRange(*quoted([*by, *order_by])).selectExpr("*", join_key_expr)
    )
    sizes = aggregate(partitioned, ["_stretch"], {"_size": "count(*)"}).select(
        "*", "_stretch.*"
    )
    offsets = sizes.selectExpr(
        "_stretch", f"sum(_size) {_over_clause(by, ['_range'])} - _size AS _shift"
    )
    row_number_expr = f"_shift + row_number() {_over_clause(['_stretch'], order_by)} AS {quote(output_col)}"
    return lookup_join(partitioned, offsets, ["_stretch"]).selectExpr(
        *quoted(df.columns), row_number_expr
    )


def get_top_n_rows(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int,
    output_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1, without sorting whole groups.

    One scan hashes each group into ``limit`` buckets and finds the minimum of the leading sort column
    in each. At least ``limit`` rows are at or below the largest of those minima, so only the few rows
    within that cutoff need ranking. If ties leave many candidates, Spark still applies a small limit
    in each task before the shuffle.
    """
    if limit < 1:
        raise ValueError(
            f"the number of rows per group must be at least 1, got {limit}"
        )
    sort_col = quote(order_by[0])
    bucketed = with_columns(
        df, {"_lot": f"pmod(xxhash64({', '.join(quoted(order_by))}), {limit})"}
    )
    bucket_minima = aggregate(bucketed, [*by, "_lot"], {"_best": f"min({sort_col})"})
    cutoffs = aggregate(
        bucket_minima, by, {"_cutoff": f"IF(count(_best) = {limit}, max(_best), NULL)"}
    )
    candidates = (
        lookup_join(df, cutoffs, by, "left")
        .where(f"({sort_col} > _cutoff) IS NOT TRUE")
        .drop("_cutoff")
    )
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = with_columns(
            candidates, {output_col: f"row_number() {_over_clause(by, order_by)}"}
        )
    else:
        numbered = number_rows(candidates, order_by, output_col, by)
    return numbered.where(f"{quote(output_col)} <= {limit}")


def get_latest_rows(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` in each group. Each task shuffles only its top row per group."""
    return (
        with_columns(df, {"_age": f"row_number() {_over_clause(by, order_by, 'DESC')}"})
        .where("_age = 1")
        .drop("_age")
    )


def _over_clause(
    by: Sequence[str], order_by: Sequence[str], direction: str = "ASC"
) -> str:
    partition_clause = f"PARTITION BY {', '.join(quoted(by))} " if by else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(f'{name} {direction}' for name in quoted(order_by))})"
